"""Column selection, null-aware filters, stacking and group statistics."""

import os
import tempfile

from pyspark.sql import functions as F

from rollwise.operators.columns import (
    attach_group_stat,
    columns_matching,
    drop_missing,
    first_rows,
    not_equal,
    union_tagged,
)
from rollwise.session import output_dir
from rollwise.sources.csv import csv_scan, load_deliveries


def test_selection_and_filters(spark):
    df = spark.createDataFrame(
        [(1, "XNA", 1, None), (2, "F", 0, 3.0), (3, None, 1, 1.0)], "k long, g string, FLAG_A int, x double"
    )
    assert columns_matching(df, required=["FLAG_"]) == ["FLAG_A"]
    assert columns_matching(df, numeric_only=True) == ["k", "FLAG_A", "x"]
    assert sorted(r["k"] for r in df.filter(not_equal("g", "XNA")).collect()) == [2, 3]
    assert [r["k"] for r in drop_missing(df, ["x"]).orderBy("k").collect()] == [2, 3]
    assert [r["k"] for r in first_rows(df, 2, [F.desc("k")]).collect()] == [3, 2]


def test_union_tagged_and_group_stats(spark):
    a = spark.createDataFrame([(1, 10.0)], "k long, v double")
    b = spark.createDataFrame([(1, 2)], "k long, w int")
    u = union_tagged({"a": a, "b": b}, tag="SRC").orderBy("SRC").collect()
    assert [(r["SRC"], r["v"], r["w"]) for r in u] == [("a", 10.0, None), ("b", None, 2)]
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, None)], "k long, v double")
    got = {(r["k"], r["v"]): r["m"] for r in attach_group_stat(df, "k", "v", "mean", "m").collect()}
    assert got[(1, 1.0)] == 2.0 and got[(2, None)] is None


def test_csv_scan_with_declared_schema_and_cap(spark):
    folder = os.path.join(tempfile.mkdtemp(), "t")
    df = spark.createDataFrame([(1, float("inf"), "NA"), (2, None, "XNA")], "k long, x double, s string")
    df.coalesce(1).write.option("header", True).csv(folder)
    back = csv_scan(spark, folder, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert csv_scan(spark, folder, schema=df.schema, limit=1).count() == 1


def test_deliveries_load_by_header_name(spark, tmp_path):
    # A made-up delivery: columns reordered, one missing, one that nobody declared.
    (tmp_path / "t.csv").write_text('NOTE,B,A\nx,"say ""hi"", you",1\nx,"",2\nx,,2\nx, b ,\n')
    schema = spark.createDataFrame([], "A bigint, B string, C double").schema
    out = output_dir(spark, "test_deliveries")
    report = {r["COLUMN_NAME"]: tuple(r)[2:] for r in load_deliveries(spark, {"t": str(tmp_path / "t.csv")}, {"t": schema}, out).collect()}
    assert report == {"A": ("loaded", 1, 3, 3, 2), "B": ("loaded", 2, 2, 3, 3), "C": ("missing", 3, None, 0, 0), "NOTE": ("extra", None, 1, None, None)}
    stored = spark.read.parquet(f"{out}/t")
    assert stored.schema == schema
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted([(1, 'say "hi", you', None), (2, "", None), (2, None, None), (None, " b ", None)], key=repr)
