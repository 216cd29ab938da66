"""Sinks: stored feature tables, header CSV hand-offs and prediction files.

Tables are published atomically: data is written to a staging folder beside
the target and renamed into place only once complete, so a reader (or a
resumed build) never sees a half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, staging: str, target: str) -> None:
    """Rename a completed staging folder to ``target``."""
    fs, src, jvm = _fs(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst):
        raise FileExistsError(target)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {target}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` atomically to ``path`` and return the stored table.

    A filter on the columns in ``partition_by`` then reads only the files that match.

    Returning the stored copy cuts the lineage: later steps read the files
    instead of recomputing the plan.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(*partition_by).save(staging)
    publish(spark, staging, path)
    return spark.read.format(fmt).load(path)


# --- header CSV hand-off ---------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Store a feature table, key included, as header CSV.

    Doubles are written with their shortest exact representation (Spark's
    default), infinities as ``Infinity``/``-Infinity`` and missing values as empty
    fields, so :func:`read_feature_csv` gives back the same table.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}._staging-{uuid.uuid4().hex}"
    df.write.options(**CSV_OPTIONS).csv(staging)
    publish(spark, staging, path)


def read_feature_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV written by :func:`write_feature_csv` with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").schema(schema).csv(path)


def prediction_file_name(model: str, split: str, median_score: float) -> str:
    """``{model}_{split}_{score with six decimals, dot replaced by underscore}``."""
    return f"{model}_{split}_{median_score:.6f}".replace(".", "_")
