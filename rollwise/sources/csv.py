"""Header CSV scans with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollwise.operators.profile import distinct_value_counts
from rollwise.sources.sinks import write_table

NULL_TOKENS = ("",)


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | None = None, limit: int | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read header CSV files with a declared schema (inferred only when none is
    given), infinities spelled as Spark writes them; ``limit`` caps the rows
    read, and the cap is pushed to the scan."""
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.limit(limit) if limit is not None else df


def scan_by_name(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, list[str]]:
    """Load header CSV files into the columns of ``schema``, found by name; also returns the header.

    Declared columns that the files lack are null, others are left out. An empty field is
    null and a quoted empty one an empty text. A value that isn't of its column's type is an error.
    """
    # With a null value that no field holds, quoted empty fields stay apart from missing ones.
    options = {"header": True, "escape": '"', "nullValue": "\x01", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    delivered = spark.read.options(**options).csv(path)
    columns = [(F.col(f"`{f.name}`") if f.name in delivered.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return delivered.select(*columns), delivered.columns


def load_deliveries(spark: SparkSession, files: Mapping[str, str], schemas: Mapping[str, StructType], out_dir: str) -> DataFrame:
    """Store each delivered CSV table with its declared columns and report how it departs from them.

    One row for each column, declared or delivered: its STATUS (loaded, missing or extra), its
    places in the declaration and in the file, and its non-null and distinct values as loaded.
    """
    report = None
    for table, path in files.items():
        declared = schemas[table].fieldNames()
        loaded, header = scan_by_name(spark, path, schemas[table])
        stored = write_table(loaded, f"{out_dir}/{table}")
        rows = [
            (table, c, "loaded" if c in declared and c in header else "missing" if c in declared else "extra", declared.index(c) + 1 if c in declared else None, header.index(c) + 1 if c in header else None)
            for c in [*declared, *(h for h in header if h not in declared)]
        ]
        columns = spark.createDataFrame(rows, "TABLE_NAME string, COLUMN_NAME string, STATUS string, DECLARED_POSITION int, DELIVERED_POSITION int")
        counts = stored.agg(*(F.count(F.col(f"`{c}`")).alias(c) for c in declared)).first()  # one number for each column
        present = spark.createDataFrame([(c, counts[i]) for i, c in enumerate(declared)], "COLUMN_NAME string, NON_NULL long")
        found = columns.join(present, "COLUMN_NAME", "left").join(distinct_value_counts(stored, declared, include_missing=False), "COLUMN_NAME", "left")
        distinct = F.when(F.col("STATUS") != "extra", F.coalesce("DISTINCT_VALUES", F.lit(0)))
        part = found.select("TABLE_NAME", "COLUMN_NAME", "STATUS", "DECLARED_POSITION", "DELIVERED_POSITION", "NON_NULL", distinct.alias("DISTINCT_VALUES"))
        report = part if report is None else report.unionByName(part)
    return write_table(report, f"{out_dir}/_report")
