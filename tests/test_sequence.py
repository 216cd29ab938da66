"""Bucketed ordered scans equal a plain per-group ordering, hot groups included."""

import random

import pandas as pd
from pyspark.sql import functions as F

from rollwise.operators.sequence import add_slices, consecutive_diff, global_positions


def _brute_gaps(rows, descending):
    pdf = pd.DataFrame(rows, columns=["g", "id", "t"])
    out = {}
    for g, part in pdf.groupby("g"):
        part = part.copy()
        part["_null"] = part["t"].isna()
        key = -part["t"] if descending else part["t"]
        part["_k"] = key
        part = part.sort_values(["_null", "_k", "id"])
        prev = None
        for pos, (_, r) in enumerate(part.iterrows(), start=1):
            t = None if pd.isna(r["t"]) else int(r["t"])
            if prev is None or t is None:
                gap = 0
            else:
                gap = prev - t if descending else t - prev
            out[int(r["id"])] = (gap, pos)
            prev = t
    return out


def test_consecutive_diff_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    ident = 0
    for g in range(20):
        n = 300 if g == 0 else rng.randint(1, 8)  # group 0 is hot and spans many buckets
        for _ in range(n):
            ident += 1
            t = None if rng.random() < 0.1 else -rng.randint(0, 3000)
            rows.append((g, ident, t))
    df = spark.createDataFrame(rows, "g long, id long, t long")
    for descending in (True, False):
        got = consecutive_diff(df, "g", "t", "id", descending, "gap", position="pos", bucket_width=16)
        got = {r["id"]: (r["gap"], r["pos"]) for r in got.collect()}
        assert got == _brute_gaps(rows, descending)


def test_global_positions_are_a_dense_ranking(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    got = global_positions(df, ["g"], "id", "pos", buckets=7)
    for r in got.collect():
        assert r["pos"] == r["id"] // 3 + 1


def test_slices_are_even_when_values_cluster(spark):
    # Nearly all keys lie close together; a few are far away.
    df = spark.range(0, 4000).select((F.col("id") + F.when(F.col("id") >= 3990, 10**12).otherwise(0)).alias("id"))
    sizes = [r["count"] for r in add_slices(df, "id", "slice", 8).groupBy("slice").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 1000
    assert global_positions(df, [], "id", "pos").orderBy("id").toPandas()["pos"].tolist() == list(range(1, 4001))


def test_rows_without_a_value_do_not_change_the_gaps(spark):
    rows = [(1, i, None if i % 2 else i * 10) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, id long, t long")
    got = {r["id"]: r["gap"] for r in consecutive_diff(df, "g", "t", "id", False, "gap").collect()}
    assert got == {i: 20 if i and i % 2 == 0 else 0 for i in range(200)}
