"""Ordered scans within groups that do not put a whole group into one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to
a single task. Histories are skewed (one applicant may hold a large share of
all rows), so the scans here split each group further into *buckets*: ranges
of the ordering value that are contiguous in the sort order. Each bucket is
scanned by its own window, and a second window over the small per-bucket
summary (one row per group and bucket) carries the state across bucket
boundaries: the running totals before the bucket and the last value of the
previous non-empty bucket. The result equals a plain window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LONG_MAX = (1 << 63) - 1


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    previous: Sequence[str] = (),
    running: Sequence[str] = (),
    position: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Per row: previous row's values, running sums and 1-based position.

    ``order`` is the full sort order within a group (it must break ties), and
    ``bucket`` a non-null number that never decreases along it. For
    each column ``c`` in ``previous`` the output gains ``{prefix}prev_{c}``
    (NULL on the group's first row); for each ``c`` in ``running`` it gains
    ``{prefix}cum_{c}``, the sum over the group's rows up to and including the
    current one; ``position`` names an optional row-number column.
    """
    by = _names(by)
    b = f"{prefix}_bucket"
    rn = f"{prefix}_rn"
    # Non-null surrogates of the group key: each key column becomes its value
    # with missing replaced by a default, plus a missing flag, so a missing key
    # forms its own group and plain equality joins can reuse the partitioning
    # of the windows.
    surrogate = {}
    for i, k in enumerate(by):
        dtype = df.schema[k].dataType
        default = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        surrogate[f"{prefix}_g{i}"] = F.coalesce(F.col(k), default)
        surrogate[f"{prefix}_n{i}"] = F.col(k).isNull()
    if not surrogate:
        surrogate[f"{prefix}_g0"] = F.lit(0)
    keys = list(surrogate)
    d = df.withColumns(surrogate).withColumn(b, bucket)
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    w_in_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = [F.row_number().over(w_in).alias(rn)]
    inner += [F.lag(F.col(c)).over(w_in).alias(f"{prefix}_lag_{c}") for c in previous]
    inner += [F.sum(F.col(c)).over(w_in_run).alias(f"{prefix}_in_{c}") for c in running]
    d = d.select("*", *inner)

    # One row per group and bucket: its size, the running-sum totals and the
    # values of its last row in the sort order.
    summary_aggs = [F.max(rn).alias(f"{prefix}_size")]
    summary_aggs += [F.max_by(F.col(c), F.col(rn)).alias(f"{prefix}_last_{c}") for c in previous]
    summary_aggs += [F.sum(F.col(c)).alias(f"{prefix}_tot_{c}") for c in running]
    summary = d.groupBy(*keys, b).agg(*summary_aggs)
    w_b = Window.partitionBy(*keys).orderBy(b)
    w_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum(f"{prefix}_size").over(w_before), F.lit(0)).alias(f"{prefix}_off")]
    carried += [F.lag(f"{prefix}_last_{c}").over(w_b).alias(f"{prefix}_carry_{c}") for c in previous]
    carried += [F.sum(f"{prefix}_tot_{c}").over(w_before).alias(f"{prefix}_base_{c}") for c in running]
    summary = summary.select(*[F.col(k).alias(f"{k}_s") for k in keys], F.col(b).alias(f"{b}_s"), *carried)

    cond = [d[k] == summary[f"{k}_s"] for k in keys] + [d[b] == summary[f"{b}_s"]]
    out = d.join(summary, on=cond, how="inner")
    cols = [F.col(c) for c in df.columns]
    for c in previous:
        cols.append(
            F.when(F.col(rn) == 1, F.col(f"{prefix}_carry_{c}"))
            .otherwise(F.col(f"{prefix}_lag_{c}"))
            .alias(f"{prefix}prev_{c}")
        )
    for c in running:
        cols.append(
            (F.coalesce(F.col(f"{prefix}_base_{c}"), F.lit(0)) + F.col(f"{prefix}_in_{c}")).alias(f"{prefix}cum_{c}")
        )
    if position:
        cols.append((F.col(f"{prefix}_off") + F.col(rn)).cast("int").alias(position))
    return out.select(*cols)


def value_bucket(sort_value: Column, width: int) -> Column:
    """Bucket of an integer sort value; NULL values get the last bucket."""
    return F.coalesce(F.floor(sort_value / F.lit(width)).cast("long"), F.lit(LONG_MAX))


def consecutive_diff(
    df: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    descending: bool,
    out: str,
    position: str | None = None,
    bucket_width: int = 32,
) -> DataFrame:
    """Gap between each row's ``value`` and the previous row's in its group.

    Rows are ordered by ``value`` (descending or ascending, missing last),
    ties by ``tiebreak``. The gap is ``previous - current`` when descending and
    ``current - previous`` when ascending, so it is never negative; the first
    row and rows with a missing value get 0. ``bucket_width`` is in units of
    ``value`` (days for day offsets).
    """
    v = F.col(value)
    sort_value = -v if descending else v
    order = [sort_value.asc_nulls_last(), F.col(tiebreak).asc()]
    bucket = value_bucket(sort_value, bucket_width)
    if position is None:
        # Rows without a value come last and get 0 in any order, so a group's are spread over many buckets.
        bucket = F.when(v.isNull(), F.lit(LONG_MAX) - F.pmod(F.xxhash64(tiebreak), F.lit(1024))).otherwise(bucket)
    scanned = ordered_scan(
        df,
        [group],
        order,
        bucket,
        previous=[value],
        position=position,
        prefix="_cd",
    )
    prev = F.col(f"_cdprev_{value}")
    gap = (prev - v) if descending else (v - prev)
    return scanned.withColumn(out, F.coalesce(gap, F.lit(0)).cast("long")).drop(f"_cdprev_{value}")


def add_slices(df: DataFrame, column: str, out: str, slices: int | None = None) -> DataFrame:
    """Add ``out``, the number of the slice of ``column``'s order that a row lies in.

    Slices are cut at approximate quantiles, so they hold about equally many rows
    however the values cluster. There are as many as shuffle partitions unless
    ``slices`` is given. Equal values share a slice; missing ones get the last.
    """
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / slices for i in range(slices + 1)]
    cuts = df.select(F.col(column).cast("double").alias("_v")).approxQuantile("_v", shares, 0.25 / slices)
    splits = sorted({float("-inf"), 0.0, *cuts, float("inf")})
    return Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep").transform(df)


def global_positions(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    out: str,
    buckets: int | None = None,
) -> DataFrame:
    """1-based position of each row within ``by`` in ascending ``order_col``.

    ``order_col`` must be unique within a group and non-null.
    """
    d = add_slices(df, order_col, "_bk", buckets)
    return ordered_scan(
        d, _names(by), [F.col(order_col).asc()], F.col("_bk"), position=out, prefix="_gp"
    ).drop("_bk")


def sort_within_groups(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Rows in ranges of ``group`` and ``order`` and sorted within each, so that stored
    groups lie together in order, the largest over several files."""
    return df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
