"""Column selection, row filters and small table utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def columns_matching(
    df: DataFrame, required: Sequence[str] = (), forbidden: Sequence[str] = (), numeric_only: bool = False
) -> list[str]:
    """Names containing every ``required`` and no ``forbidden`` substring, in schema order."""
    out = []
    for f in df.schema.fields:
        if numeric_only and not isinstance(f.dataType, NumericType):
            continue
        if all(r in f.name for r in required) and not any(x in f.name for x in forbidden):
            out.append(f.name)
    return out


def not_equal(column: str, value) -> Column:
    """Rows whose value differs from ``value``; missing values are kept."""
    return ~F.col(column).eqNullSafe(F.lit(value))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    return df.na.drop(subset=list(columns))


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps only n rows)."""
    return df.orderBy(*order).limit(n)


def union_tagged(tables: dict[str, DataFrame], tag: str | None = None) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns become
    missing and ``tag`` (when given) records each row's origin."""
    parts = [(df.withColumn(tag, F.lit(name)) if tag else df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def attach_group_stat(df: DataFrame, key: str, column: str | None, stat: str, out: str) -> DataFrame:
    """Copy a per-group count, mean or sum onto each row of the group.

    Computed as a grouped aggregate joined back on the key rather than a window,
    so the aggregate combines before the shuffle and a large group is not held
    by one task.
    """
    if stat == "size":
        agg = F.count(F.lit(1))
    elif stat == "count":
        agg = F.count(F.col(column))
    elif stat == "mean":
        agg = F.avg(F.col(column))
    elif stat == "sum":
        agg = F.sum(F.col(column))
    else:
        raise ValueError(f"unknown statistic {stat!r}")
    stats = df.groupBy(key).agg(agg.alias(out))
    return df.join(stats, key, "left")
