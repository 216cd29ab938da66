"""How far the distribution of each column differs between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollwise.operators.sequence import ordered_scan
from rollwise.session import cut_lineage


def value_counts(left: DataFrame, right: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """(COLUMN_NAME, VALUE, _left, _right): how often each table holds each value, missing being one."""

    def values(df: DataFrame, is_left: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(f"`{c}`").cast(kind).alias("VALUE")) for c in columns]
        return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*", F.lit(is_left).alias("_l"))

    both = values(left, 1).union(values(right, 0))
    return both.groupBy("COLUMN_NAME", "VALUE").agg(F.sum("_l").alias("_left"), F.sum(1 - F.col("_l")).alias("_right"))


def with_totals(counts: DataFrame) -> DataFrame:
    """Add each column's rows and missing values in either table."""
    missing = F.col("VALUE").isNull()
    totals = counts.groupBy("COLUMN_NAME").agg(
        *(F.sum(c).alias(f"_all{c}") for c in ("_left", "_right")),
        *(F.sum(F.when(missing, F.col(c)).otherwise(0)).alias(f"_none{c}") for c in ("_left", "_right")),
    )
    return counts.join(totals, "COLUMN_NAME")


def summary(counts: DataFrame, kind: str, distance: F.Column) -> DataFrame:
    shares = [F.try_divide(F.first(f"_none{side}"), F.first(f"_all{side}")).alias(f"_missing{side}") for side in ("_left", "_right")]
    return counts.groupBy("COLUMN_NAME").agg(F.lit(kind).alias("KIND"), *shares, distance.alias("DISTANCE"))


def column_drift(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """COLUMN_NAME, KIND, _missing_left, _missing_right and DISTANCE, from 0 (same distribution) to 1.

    Numbers: the largest difference between the shares of values up to any x (missing ones left out).
    Text: half the sum of the differences between the shares of each value (missing being one). The
    distance is missing where a table has nothing to compare. Rows are counted by value before
    anything is sorted; the counts are then summed up in ranges, so no task sees all values of a column.
    """
    text = [c for c in columns if isinstance(right.schema[c].dataType, StringType)]
    numbers = [c for c in columns if c not in text]
    parts = [right.sparkSession.createDataFrame([(c, "text" if c in text else "numeric") for c in columns], "COLUMN_NAME string, KIND string")]
    if text:
        counts = with_totals(cut_lineage(value_counts(left, right, text, "string")))
        apart = F.abs(F.try_divide("_left", "_all_left") - F.try_divide("_right", "_all_right"))
        parts.append(summary(counts, "text", F.sum(apart) / 2))
    if numbers:
        counts = value_counts(left, right, numbers, "double").repartitionByRange("COLUMN_NAME", "VALUE")
        counts = with_totals(cut_lineage(counts.withColumn("_range", F.spark_partition_id())))
        present = {f"_has{c}": F.when(F.col("VALUE").isNull(), 0).otherwise(F.col(c)) for c in ("_left", "_right")}
        scanned = ordered_scan(counts.withColumns(present), ["COLUMN_NAME"], [F.col("VALUE").asc()], F.col("_range"), running=list(present))
        share = {c: F.try_divide(f"cum__has{c}", F.col(f"_all{c}") - F.col(f"_none{c}")) for c in ("_left", "_right")}
        parts.append(summary(scanned, "numeric", F.max(F.abs(share["_left"] - share["_right"]))))
    found = parts[1]
    for part in parts[2:]:
        found = found.union(part)
    return parts[0].join(found.drop("KIND"), "COLUMN_NAME", "left")
