"""Column expressions: ratios, flags, lookups and row statistics."""

from rollwise.functions.scalar import (
    fill_constant,
    flag_unless_equal,
    flag_unless_negative,
    map_values,
    nan_to_null,
    positive_part,
    ratio,
    row_count,
    row_kurtosis,
    row_mean,
    row_product,
    row_std,
    row_sum,
    sentinel_to_null,
    smoothed_ratio,
)

__all__ = [
    "fill_constant",
    "flag_unless_equal",
    "flag_unless_negative",
    "map_values",
    "nan_to_null",
    "positive_part",
    "ratio",
    "row_count",
    "row_kurtosis",
    "row_mean",
    "row_product",
    "row_std",
    "row_sum",
    "sentinel_to_null",
    "smoothed_ratio",
]
