"""Streams over a folder of delivered files: results equal the batch jobs, also
when the stream is stopped and restarted from its checkpoint midway."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from rollwise.plans.bureau import loan_risk_table
from rollwise.plans.history import installment_features
from rollwise.streaming.balance_risk import LoanRiskStore, start_balance_risk_stream
from rollwise.streaming.installments import InstalmentFeatureStore, start_installment_stream
from rollwise.streaming.pos_cash import pos_cash_statistics, read_pos_cash_store, start_pos_cash_stream


def _deliver(df, folder, parts, start=0):
    """Write ``parts`` slices of ``df`` as single Parquet files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    slices = df.withColumn("_s", F.pmod(F.xxhash64("SK_ID_CURR" if "SK_ID_CURR" in df.columns else "SK_ID_BUREAU",
                                                    F.monotonically_increasing_id()), F.lit(parts)))
    for i in range(parts):
        aside = tempfile.mkdtemp()
        slices.filter(F.col("_s") == i).drop("_s").coalesce(1).write.mode("overwrite").parquet(aside + "/o")
        for name in os.listdir(aside + "/o"):
            if name.endswith(".parquet"):
                shutil.move(os.path.join(aside, "o", name), os.path.join(folder, f"d{start + i:03d}.parquet"))


def _same(got, expected, key):
    g = {r[key]: r for r in got.collect()}
    e = {r[key]: r for r in expected.collect()}
    assert g.keys() == e.keys()
    for k, row in e.items():
        for c in expected.columns:
            a, b = g[k][c], row[c]
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12)
            else:
                assert a == b


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_pos_cash_stream_survives_restart(spark, medium_dir):
    rows = spark.read.parquet(os.path.join(medium_dir, "pos_cash_balance.parquet"))
    root = tempfile.mkdtemp()
    halves = rows.randomSplit([0.5, 0.5], seed=11)
    _deliver(halves[0], f"{root}/in", 3)
    _run(start_pos_cash_stream(spark, f"{root}/in", f"{root}/store", f"{root}/ckpt"))
    _deliver(halves[1], f"{root}/in", 3, start=3)
    _run(start_pos_cash_stream(spark, f"{root}/in", f"{root}/store", f"{root}/ckpt"))
    _same(read_pos_cash_store(spark, f"{root}/store"), pos_cash_statistics(rows), "SK_ID_CURR")


def test_instalment_stream_equals_batch_features(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "installments_payments.parquet"))
    root = tempfile.mkdtemp()
    halves = rows.randomSplit([0.5, 0.5], seed=5)
    _deliver(halves[0], f"{root}/in", 2)
    _run(start_installment_stream(spark, f"{root}/in", f"{root}/store", f"{root}/ckpt"))
    _deliver(halves[1], f"{root}/in", 2, start=2)
    _run(start_installment_stream(spark, f"{root}/in", f"{root}/store", f"{root}/ckpt"))
    _same(InstalmentFeatureStore(spark, f"{root}/store").table(), installment_features(rows), "SK_ID_CURR")


def test_balance_risk_stream_equals_batch_scores(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "bureau_balance.parquet"))
    root = tempfile.mkdtemp()
    _deliver(rows, f"{root}/in", 3)
    _run(start_balance_risk_stream(spark, f"{root}/in", f"{root}/store", f"{root}/ckpt"))
    expected, _ = loan_risk_table(rows)
    _same(LoanRiskStore(spark, f"{root}/store").scores(), expected, "SK_ID_BUREAU")


def test_loan_months_count_once_and_conflicts_are_set_aside(spark):
    schema = "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"
    first = spark.createDataFrame([(1, -1, "2"), (1, -1, "2"), (2, 0, "1"), (3, -2, None), (None, -1, "5")], schema)
    late = spark.createDataFrame([(1, -3, "1"), (2, 0, "C"), (4, -5, "X"), (3, -2, None)], schema)
    store = LoanRiskStore(spark, tempfile.mkdtemp(), n_buckets=3)
    for batch in (first, late, late, first):
        store.apply(batch)
    expected, _ = loan_risk_table(first.union(late))
    _same(store.scores(), expected, "SK_ID_BUREAU")
    assert [r[0] for r in store.quarantine().collect()] == [2]
