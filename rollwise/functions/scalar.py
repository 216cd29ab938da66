"""Column expressions shared by the feature jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation. Missing values follow the tabular convention the
features were designed with: NaN counts as missing, a ratio by zero is a signed
infinity, 0/0 is missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values, infinities included, are kept."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, on_zero: str = "infinity") -> Column:
    """``a / b`` as a double.

    ``x / 0`` is +infinity for x > 0 and -infinity for x < 0; ``0 / 0`` and a
    missing operand give NULL. ``on_zero='null'`` turns every division by zero
    into NULL instead. The division itself only runs on non-zero denominators,
    so ANSI mode can stay on.
    """
    a = col(numerator).cast("double")
    b = col(denominator).cast("double")
    if on_zero == "null":
        zero = F.lit(None).cast("double")
    elif on_zero == "infinity":
        zero = F.when(a > 0, F.lit(POS_INF)).when(a < 0, F.lit(NEG_INF))
    else:
        raise ValueError(f"unknown on_zero: {on_zero}")
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(b == 0, zero).otherwise(
        nan_to_null(F.try_divide(a, b))
    )


def smoothed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``a / (1 + b)``, the ratio used for amounts that may be zero."""
    return ratio(numerator, F.lit(1) + col(denominator))


def sentinel_to_null(c: ColumnOrName, sentinel=365243) -> Column:
    """A magic value (by default 365243 days, 'not applicable') becomes NULL."""
    return F.nullif(col(c), F.lit(sentinel))


def fill_constant(c: ColumnOrName, value) -> Column:
    return F.coalesce(col(c), F.lit(value))


def positive_part(c: ColumnOrName) -> Column:
    """``x`` when positive, otherwise 0; missing also gives 0."""
    c = col(c)
    return F.when(c > 0, c).otherwise(F.lit(0))


def flag_unless_equal(c: ColumnOrName, value) -> Column:
    """0 when ``c`` equals ``value`` exactly, otherwise 1 (missing gives 1)."""
    return F.when(col(c).eqNullSafe(F.lit(value)), F.lit(0)).otherwise(F.lit(1))


def flag_unless_negative(c: ColumnOrName) -> Column:
    """0 for negative values, otherwise 1 (zero and missing give 1)."""
    return F.when(col(c) < 0, F.lit(0)).otherwise(F.lit(1))


def map_values(c: ColumnOrName, mapping: Mapping, value_type: str = "double") -> Column:
    """Look ``c`` up in a small literal mapping; unknown or missing gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*pairs), col(c))


# --- row statistics across columns, missing values skipped -----------------


def _present(cols: Sequence[ColumnOrName]) -> list[tuple[Column, Column]]:
    out = []
    for c in cols:
        c = col(c).cast("double")
        out.append((c, c.isNotNull()))
    return out


def row_count(cols: Sequence[ColumnOrName]) -> Column:
    return sum((p.cast("int") for _, p in _present(cols)), F.lit(0))


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Sum of the non-missing values; 0 when there are none."""
    return sum((F.coalesce(c, F.lit(0.0)) for c, _ in _present(cols)), F.lit(0.0))


def row_mean(cols: Sequence[ColumnOrName]) -> Column:
    """Mean of the non-missing values; NULL when there are none."""
    n = row_count(cols)
    return F.when(n > 0, row_sum(cols) / n)


def _central_power_sum(cols: Sequence[ColumnOrName], k: int) -> Column:
    mean = row_mean(cols)
    return sum(
        (F.when(p, F.pow(c - mean, k)).otherwise(F.lit(0.0)) for c, p in _present(cols)),
        F.lit(0.0),
    )


def row_std(cols: Sequence[ColumnOrName]) -> Column:
    """Sample standard deviation of the non-missing values; NULL below two."""
    n = row_count(cols)
    s2 = _central_power_sum(cols, 2)
    return F.when(n >= 2, F.sqrt(s2 / (n - 1)))


def row_kurtosis(cols: Sequence[ColumnOrName], eps: float = 1e-14) -> Column:
    """Bias-corrected excess kurtosis of the non-missing values.

    With ``Sk`` the sum of k-th powers of deviations from the mean:
    ``n(n+1)(n-1) S4 / ((n-2)(n-3) S2^2) - 3(n-1)^2 / ((n-2)(n-3))``.
    NULL for fewer than four values, 0 when the values are constant.
    """
    n = row_count(cols).cast("double")
    s2 = _central_power_sum(cols, 2)
    s4 = _central_power_sum(cols, 4)
    s2 = F.when(F.abs(s2) < eps, F.lit(0.0)).otherwise(s2)
    s4 = F.when(F.abs(s4) < eps, F.lit(0.0)).otherwise(s4)
    adj = F.lit(3.0) * (n - 1) * (n - 1) / ((n - 2) * (n - 3))
    value = n * (n + 1) * (n - 1) * s4 / ((n - 2) * (n - 3) * s2 * s2) - adj
    return F.when(n < 4, F.lit(None).cast("double")).when(s2 == 0, F.lit(0.0)).otherwise(value)


def row_product(cols: Sequence[ColumnOrName]) -> Column:
    """Product of the columns; missing when any of them is."""
    out = None
    for c in cols:
        c = col(c).cast("double")
        out = c if out is None else out * c
    return out


# --- staged row statistics for wide inputs -----------------------------------


def with_row_moments(df, cols: Sequence[str], tag: str):
    """Add ``_{tag}_n``, ``_{tag}_sum``, ``_{tag}_mean``, ``_{tag}_s2`` and
    ``_{tag}_s4`` (count, sum, mean and central power sums of the non-missing
    values of ``cols``).

    The mean is materialised in its own projection before the power sums use
    it, which keeps expression trees linear in the number of columns.
    """
    present = _present(cols)
    n = sum((p.cast("int") for _, p in present), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c, _ in present), F.lit(0.0))
    d = df.withColumns({f"_{tag}_n": n, f"_{tag}_sum": total})
    d = d.withColumn(f"_{tag}_mean", F.when(F.col(f"_{tag}_n") > 0, F.col(f"_{tag}_sum") / F.col(f"_{tag}_n")))
    mean = F.col(f"_{tag}_mean")
    powers = {}
    for k in (2, 4):
        powers[f"_{tag}_s{k}"] = sum(
            (F.when(p, F.pow(c - mean, k)).otherwise(F.lit(0.0)) for c, p in present), F.lit(0.0)
        )
    return d.withColumns(powers)


def moments_std(tag: str) -> Column:
    n = F.col(f"_{tag}_n")
    return F.when(n >= 2, F.sqrt(F.col(f"_{tag}_s2") / (n - 1)))


def moments_kurtosis(tag: str, eps: float = 1e-14) -> Column:
    n = F.col(f"_{tag}_n").cast("double")
    s2 = F.col(f"_{tag}_s2")
    s4 = F.col(f"_{tag}_s4")
    adj = F.lit(3.0) * (n - 1) * (n - 1) / ((n - 2) * (n - 3))
    value = n * (n + 1) * (n - 1) * s4 / ((n - 2) * (n - 3) * s2 * s2) - adj
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(F.abs(s2) < eps, F.lit(0.0))
        .otherwise(value)
    )


def moments_columns(tag: str) -> list[str]:
    return [f"_{tag}_{s}" for s in ("n", "sum", "mean", "s2", "s4")]
