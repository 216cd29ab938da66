"""Round trips, atomic publication, resumable builds and idempotent upserts."""

import csv
import io
import math
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from rollwise.plans.assemble import STAGES, feature_table_roundtrip, staged_feature_build
from rollwise.plans.history import installment_features
from rollwise.sources import sinks, store as stores
from rollwise.sources.sinks import prediction_file_name, write_table
from rollwise.sources.store import read_store, upsert
from rollwise.sources.zipped import ingest_zipped_tables, whole_records, zip_csv_records
from rollwise.streaming.installments import InstalmentFeatureStore


def test_feature_csv_round_trip_keeps_infinities_nulls_and_bits(spark):
    rows = [(1, math.inf, None, 0.1 + 0.2, "a, b"), (2, -math.inf, 1e-300, 1 / 3, None), (3, 5e300, -0.0, 2.5, "é")]
    df = spark.createDataFrame(rows, "k bigint, x double, y double, z double, s string")
    back = feature_table_roundtrip(df, os.path.join(tempfile.mkdtemp(), "t"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_write_table_publishes_once(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_prediction_file_name():
    assert prediction_file_name("model", "train", 0.7654321) == "model_train_0_765432"


def test_upsert_replaces_and_inserts_by_key(spark):
    path = os.path.join(tempfile.mkdtemp(), "store")
    upsert(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), "k", n_buckets=4)
    upsert(spark, path, spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), "k", n_buckets=4)
    got = sorted((r["k"], r["v"]) for r in read_store(spark, path).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]


@pytest.mark.parametrize("first", [[], [(1, "a"), (2, "b")]])
def test_a_stop_inside_an_upsert_loses_nothing(spark, monkeypatch, tmp_path, first):
    path, schema = f"{tmp_path}/store", "k long, v string"
    if first:
        upsert(spark, path, spark.createDataFrame(first, schema), "k", n_buckets=2)
    batch = spark.createDataFrame([(2, "B"), (3, "c")], schema)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(stores, "publish", stop)
        upsert(spark, path, batch, "k", n_buckets=2)
    assert stores.store_exists(spark, path) == bool(first)
    if first:
        assert sorted(map(tuple, read_store(spark, path).collect())) == first
    upsert(spark, path, batch, "k", n_buckets=5)  # a store keeps its own bucket count
    assert sorted(map(tuple, read_store(spark, path).collect())) == [*first[:1], (2, "B"), (3, "c")]


def test_a_store_reads_only_the_buckets_of_the_keys_and_can_grow(spark, tmp_path):
    path = f"{tmp_path}/store"
    assert stores.read_keys(spark, path, spark.range(3), "id") is None
    upsert(spark, path, spark.range(100).withColumn("v", F.lit("a")), "id", n_buckets=4)
    few = spark.range(7, 8)
    found = stores.read_keys(spark, path, few, "id")
    assert found.collect() == [(7, "a")] and len({os.path.dirname(f) for f in found.inputFiles()}) == 1
    stores.rebucket(spark, path, "id", 16)
    assert len(stores.newest_buckets(spark, path)) > 4
    upsert(spark, path, few.withColumn("v", F.lit("b")), "id")
    assert sorted(map(tuple, read_store(spark, path).collect())) == [(i, "b" if i == 7 else "a") for i in range(100)]


def test_instalment_store_batches_are_idempotent(spark, medium_dir):
    payments = spark.read.parquet(os.path.join(medium_dir, "installments_payments.parquet"))
    parts = payments.randomSplit([0.5, 0.5], seed=3)
    store = InstalmentFeatureStore(spark, tempfile.mkdtemp())
    assert store.apply(parts[0], 0)
    assert store.apply(parts[1], 1)
    assert not store.apply(parts[1], 1)
    got = sorted(store.table().collect())
    expected = sorted(installment_features(payments).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            assert a == pytest.approx(b, rel=1e-9, nan_ok=True) if isinstance(a, float) else a == b


def test_staged_build_resumes_without_rebuilding(spark, small_dir):
    build = tempfile.mkdtemp()
    first = staged_feature_build(spark, small_dir, build, stop_after=2).collect()
    assert [r["TABLE_NAME"] for r in first] == [s.name for s in STAGES[:2]]
    stamp = os.path.getmtime(os.path.join(build, STAGES[0].name))
    full = staged_feature_build(spark, small_dir, build).collect()
    assert [r["TABLE_NAME"] for r in full] == [s.name for s in STAGES]
    assert os.path.getmtime(os.path.join(build, STAGES[0].name)) == stamp
    again = staged_feature_build(spark, small_dir, build).collect()
    assert again == full


def test_instalment_batch_replayed_after_a_stop_is_not_double_counted(spark, small_dir):
    import shutil

    payments = spark.read.parquet(os.path.join(small_dir, "installments_payments.parquet"))
    parts = payments.randomSplit([0.4, 0.6], seed=9)
    root = tempfile.mkdtemp()
    store = InstalmentFeatureStore(spark, root)
    store.apply(parts[0], 0)
    store.apply(parts[1], 1)
    # Simulate a stop after the state was written but before the batch was
    # logged: the replayed batch must leave the state unchanged.
    shutil.rmtree(os.path.join(root, "applied", "batch=1"))
    assert store.apply(parts[1], 1)
    got = {r["SK_ID_CURR"]: r for r in store.table().collect()}
    for e in installment_features(payments).collect():
        g = got[e["SK_ID_CURR"]]
        assert g["INSTAL_COUNT"] == e["INSTAL_COUNT"]
        assert g["INSTAL_AMT_PAYMENT_SUM"] == pytest.approx(e["INSTAL_AMT_PAYMENT_SUM"], rel=1e-9)


def test_csv_hand_off_keeps_text_exact(spark, tmp_path):
    df = spark.createDataFrame([(1, ' a '), (2, 'say "hi"'), (3, "Cash, cash"), (4, None)], "k int, t string")
    sinks.write_feature_csv(df, f"{tmp_path}/table")
    assert sorted(sinks.read_feature_csv(spark, f"{tmp_path}/table", df.schema).collect()) == sorted(df.collect())


def test_archives_are_streamed_whatever_their_size(spark, tmp_path):
    folder = tmp_path / "two words"
    folder.mkdir()
    with zipfile.ZipFile(folder / "t.zip", "w") as archive:
        archive.writestr("t.csv", "A,B\n" + "".join(f"{i},x\n" for i in range(50_000)))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        for path in (str(folder), f"file://{folder}"):
            records = zip_csv_records(spark, path)
            assert records.agg(F.count("*"), F.max("LINE"), F.sum(F.col("FIELDS")[0].cast("long"))).first()[:] == (50_000, 50_000, 1_249_975_000)
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_archives_are_cut_between_records(spark, tmp_path):
    # Made-up lines: quoted line ends, an empty line and a quote inside a plain field.
    text = "".join(f'{i},"a\n""b""\n{i}"\n' if i % 3 else f'{i},6" x\n' for i in range(1, 30)) + "\n31,\n"
    records = list(csv.reader(io.StringIO(text, newline="")))
    for rows in (1, 2, 7, 1000):
        blocks = list(whole_records(iter(io.StringIO(text, newline="")), rows))
        assert "".join(t for _, t in blocks) == text and (len(blocks) > 1) == (rows < 1000)
        parsed = [(first + i, rec) for first, t in blocks for i, rec in enumerate(csv.reader(io.StringIO(t, newline="")))]
        assert parsed == list(enumerate(records, start=1))
    with zipfile.ZipFile(tmp_path / "t.zip", "w") as archive:
        archive.writestr("t.csv", "A,B\n" + text)
    found = zip_csv_records(spark, str(tmp_path)).orderBy("LINE").collect()
    assert [(r["LINE"], r["FIELDS"]) for r in found] == [(i, [v or None for v in rec]) for i, rec in enumerate(records, start=1)]


def test_zipped_columns_are_found_by_name(spark, tmp_path):
    # Made-up archive: columns reordered, one extra, one missing, and a record with a field too many.
    with zipfile.ZipFile(tmp_path / "t.zip", "w") as archive:
        archive.writestr("t.csv", "C,X,A\n0.5,x,1\n1.5,x,2\n2.5,x,3,4\n,x,5\n")
    schema = spark.createDataFrame([], "A int, B string, C double").schema
    report = ingest_zipped_tables(spark, str(tmp_path), {"t": schema}, f"{tmp_path}/out").first()
    assert report[:] == ("t", 4, 1, 3)
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/t").collect())) == [(1, None, 0.5), (2, None, 1.5), (5, None, None)]


def test_upsert_writes_one_file_to_a_bucket(spark, tmp_path):
    for start in (0, 500):
        upsert(spark, str(tmp_path / "store"), spark.range(start, start + 1000, 1, 16).withColumnRenamed("id", "k"), "k", 4)
    versions = sorted((tmp_path / "store").glob("version-*"))
    assert [len(list(v.glob("BUCKET=*/*.parquet"))) for v in versions] == [4, 4]
    assert read_store(spark, str(tmp_path / "store")).count() == 1500
