"""Declarative group aggregates.

A spec maps a column to the statistics wanted for it, e.g.
``{"AMT_PAYMENT": ["min", "max", "mean", "sum"]}``. It expands to plain Spark
aggregate expressions, so one ``groupBy().agg()`` computes every statistic
of a table (segments included) with partial aggregation before the shuffle.

Statistics follow the tabular conventions of the features: missing values are
skipped, a sum over nothing is 0, variance and deviation are sample
statistics (missing below two values), NaN results become NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions.scalar import nan_to_null

STATISTICS = ("min", "max", "mean", "sum", "var", "std", "median", "count", "size", "nunique")


def default_name(prefix: str, column: str, statistic: str) -> str:
    """``{PREFIX}{column}_{STAT}``, the naming of the rollup tables."""
    return f"{prefix}{column}_{statistic.upper()}"


def statistic(column: str, stat: str, segment: Column | None = None) -> Column:
    """One aggregate of ``column``, restricted to rows where ``segment`` holds.

    Inside a segment the result is NULL for groups without segment rows, as a
    left join of a separately aggregated subset would give.
    """
    c = F.col(column)
    if segment is not None:
        c = F.when(segment, c)
    if stat == "min":
        out = F.min(c)
    elif stat == "max":
        out = F.max(c)
    elif stat == "mean":
        out = nan_to_null(F.avg(c))
    elif stat == "sum":
        out = F.coalesce(F.sum(c), F.lit(0))
        if segment is None:
            return out
    elif stat == "var":
        out = nan_to_null(F.var_samp(c))
    elif stat == "std":
        out = nan_to_null(F.stddev_samp(c))
    elif stat == "median":
        out = F.median(c)
    elif stat == "count":
        out = F.count(c)
        if segment is None:
            return out
    elif stat == "size":
        if segment is None:
            return F.count(F.lit(1))
        out = F.count_if(segment)
    elif stat == "nunique":
        out = F.count_distinct(c)
        if segment is None:
            return out
    else:
        raise ValueError(f"unknown statistic {stat!r}; expected one of {STATISTICS}")
    if segment is not None and stat in ("sum", "count", "size", "nunique"):
        return F.when(F.count_if(segment) > 0, out)
    return out


def spec_columns(
    spec: Mapping[str, Sequence[str]],
    prefix: str = "",
    segment: Column | None = None,
    name: Callable[[str, str, str], str] = default_name,
) -> list[Column]:
    """Aggregate expressions for a spec, named ``name(prefix, column, stat)``."""
    out = []
    for column, stats in spec.items():
        for stat in stats:
            out.append(statistic(column, stat, segment).alias(name(prefix, column, stat)))
    return out


def aggregate_spec(
    df: DataFrame,
    key: str | Sequence[str],
    spec: Mapping[str, Sequence[str]],
    prefix: str = "",
    segments: Mapping[str, Column] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``key`` and apply ``spec`` once overall and once per segment.

    ``segments`` maps a name prefix to a row condition (for example
    ``{"APPROVED_": status == "Approved"}``); each segment repeats the spec in
    the same aggregation, so the table is read and shuffled once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = spec_columns(spec, prefix)
    for seg_prefix, cond in (segments or {}).items():
        aggs += spec_columns(spec, seg_prefix, segment=cond)
    aggs += list(extra)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return df.filter(not_null).groupBy(*keys).agg(*aggs)


def all_columns_spec(df: DataFrame, exclude: Sequence[str], stats: Sequence[str]) -> dict[str, list[str]]:
    """Apply the same statistics to every column not in ``exclude``."""
    return {c: list(stats) for c in df.columns if c not in set(exclude)}


def share_columns(
    vocabulary: Mapping[str, Sequence[str]],
    prefix: str = "",
    nan_indicator: bool = True,
    suffix: str = "_MEAN",
) -> list[Column]:
    """Per group, the share of rows holding each value of each text column.

    Rows whose value is missing stay in the denominator; with the missing
    indicator on, the shares of a column sum to 1.
    """
    out = []
    for column, values in vocabulary.items():
        c = F.col(column)
        for v in values:
            out.append(F.avg(c.eqNullSafe(F.lit(v)).cast("double")).alias(f"{prefix}{column}_{v}{suffix}"))
        if nan_indicator:
            out.append(F.avg(c.isNull().cast("double")).alias(f"{prefix}{column}_nan{suffix}"))
    return out


def long_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Shares in long form: (key, COLUMN_NAME, VALUE, SHARE) for observed values.

    Counts per (key, column, value) are combined before the shuffle, and the
    per-key totals come from the same counts, so a hot key costs no more than
    its number of distinct values.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], f"{key} bigint, COLUMN_NAME string, VALUE string, SHARE double")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("VALUE")) for c in columns])
    )
    long = df.filter(F.col(key).isNotNull()).select(key, pairs.alias("_p")).select(key, "_p.COLUMN_NAME", "_p.VALUE")
    counts = long.groupBy(key, "COLUMN_NAME", "VALUE").agg(F.count(F.lit(1)).alias("_n"))
    totals = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, key).select(
        key, "COLUMN_NAME", "VALUE", (F.col("_n") / F.col("_total")).alias("SHARE")
    )


def wide_to_long(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str], name_col: str, value_col: str) -> DataFrame:
    """Unpivot: one row per id and entry of ``columns`` (label -> column)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(label).alias(name_col), F.col(c).alias(value_col)) for label, c in columns.items()])
    )
    return df.select(*ids, pairs.alias("_p")).select(*ids, f"_p.{name_col}", f"_p.{value_col}")
