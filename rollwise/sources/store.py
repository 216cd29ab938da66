"""A keyed Parquet store with upserts, and a log of applied batches.

Rows lie in buckets, ``pmod(xxhash64(key), n)``. An upsert writes new copies of
the buckets its keys fall into as one version, which a single rename publishes;
the newest copy of each bucket counts. A stop at any point therefore leaves the
last version whole, and readers keep the files they opened. The bucket count is
kept in the versions' names; :func:`rebucket` changes it as a store grows. Old
copies stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.session import cut_lineage
from rollwise.sources.sinks import _fs, path_exists, publish

BUCKET = "BUCKET"
DEFAULT_BUCKETS = 64


def bucket_of(key: str, n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")


def newest_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with the newest copy of each bucket; empty where no version is published.

    Versions with another bucket count than the newest were replaced as a whole.
    """
    _, n_buckets = last_version(spark, path) or (0, 0)
    fs, pattern, _ = _fs(spark, f"{path.rstrip('/')}/version-*-{n_buckets}/{BUCKET}=*")
    found = sorted(str(s.getPath().toString()) for s in fs.globStatus(pattern) or [])
    return {int(folder.rsplit("=", 1)[1]): folder for folder in found}


def last_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Number and bucket count of the newest version."""
    fs, pattern, _ = _fs(spark, f"{path.rstrip('/')}/version-*")
    names = [s.getPath().getName().split("-") for s in fs.globStatus(pattern) or []]
    return max(((int(n), int(buckets)) for _, n, buckets in names), default=None)


def store_exists(spark: SparkSession, path: str) -> bool:
    return bool(newest_buckets(spark, path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(*newest_buckets(spark, path).values())


def read_keys(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame | None:
    """The stored rows of ``keys``, from the buckets these fall into; None where there are no such buckets.

    ``keys`` is used twice, so it should be stored.
    """
    current = newest_buckets(spark, path)
    if not current:
        return None
    _, n_buckets = last_version(spark, path)
    touched = [r[0] for r in keys.select(bucket_of(key, n_buckets)).distinct().collect()]
    folders = [current[b] for b in touched if b in current]
    return spark.read.parquet(*folders).join(keys.select(key), key, "left_semi") if folders else None


def publish_version(spark: SparkSession, path: str, rows: DataFrame, version: int, n_buckets: int) -> None:
    """Write each bucket by one task; otherwise every task would add a small file to every bucket."""
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(staging)
    publish(spark, staging, f"{path.rstrip('/')}/version-{version:08d}-{n_buckets}")


def rebucket(spark: SparkSession, path: str, key: str, n_buckets: int) -> None:
    """Store all rows anew in ``n_buckets`` buckets, so that batches go on touching small parts of a grown store."""
    version, before = last_version(spark, path)
    if before != n_buckets:
        rows = read_store(spark, path).withColumn(BUCKET, bucket_of(key, n_buckets))
        publish_version(spark, path, rows, version + 1, n_buckets)


def upsert(spark: SparkSession, path: str, rows: DataFrame, key: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace or insert ``rows`` (one per key) in the store at ``path``.

    ``n_buckets`` counts for a new store only.
    """
    version, n_buckets = last_version(spark, path) or (0, n_buckets)
    new = rows.withColumn(BUCKET, bucket_of(key, n_buckets))
    current = newest_buckets(spark, path)
    if current:
        new = cut_lineage(new)
        touched = [r[BUCKET] for r in new.select(BUCKET).distinct().collect()]
        folders = [current[b] for b in touched if b in current]
        if folders:
            kept = spark.read.parquet(*folders).join(new.select(key), key, "left_anti")
            new = kept.withColumn(BUCKET, bucket_of(key, n_buckets)).unionByName(new)
    publish_version(spark, path, new, version + 1, n_buckets)


def batch_applied(spark: SparkSession, log_dir: str, batch_id: int) -> bool:
    return path_exists(spark, f"{log_dir.rstrip('/')}/batch={batch_id}")


def mark_applied(spark: SparkSession, log_dir: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "BATCH_ID bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{log_dir.rstrip('/')}/batch={batch_id}"
    )
