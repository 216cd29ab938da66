"""Column expressions against small hand-made rows and pandas."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollwise.functions.scalar import (
    flag_unless_equal,
    flag_unless_negative,
    map_values,
    moments_kurtosis,
    moments_std,
    positive_part,
    ratio,
    row_kurtosis,
    row_mean,
    row_std,
    row_sum,
    sentinel_to_null,
    with_row_moments,
)


def test_ratio_signed_infinity_and_missing(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, None), (6.0, 3.0)], "a double, b double"
    )
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == 2.0


def test_ratio_null_on_zero_option(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "a double, b double")
    assert df.select(ratio("a", "b", on_zero="null")).first()[0] is None


def test_kurtosis_matches_bias_corrected_formula(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0, 0.0, 0.0), (2.0, 2.0, 2.0, 2.0, 2.0), (1.0, 2.0, None, None, None)],
                               "a double, b double, c double, d double, e double")
    cols = ["a", "b", "c", "d", "e"]
    got = [r[0] for r in df.select(row_kurtosis(cols)).collect()]
    assert got[0] == pytest.approx(5.0)
    assert got[1] == 0.0
    assert got[2] is None
    staged = with_row_moments(df, cols, "t").select(moments_kurtosis("t"), moments_std("t")).collect()
    assert staged[0][0] == pytest.approx(5.0)
    assert staged[1][0] == 0.0 and staged[2][0] is None


def test_row_statistics_agree_with_pandas(spark):
    rows = [(1.0, None, 3.0, 4.0), (None, None, None, None), (0.5, 0.5, 7.0, -1.0), (2.0, None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    got = df.select(row_sum(cols).alias("s"), row_mean(cols).alias("m"), row_std(cols).alias("sd")).toPandas()
    pdf = pd.DataFrame(rows, columns=cols)
    exp_sum = pdf.sum(axis=1)
    exp_mean = pdf.mean(axis=1)
    exp_std = pdf.std(axis=1)
    for i in range(len(rows)):
        assert got["s"][i] == pytest.approx(exp_sum[i])
        if pd.isna(exp_mean[i]):
            assert pd.isna(got["m"][i])
        else:
            assert got["m"][i] == pytest.approx(exp_mean[i])
        if pd.isna(exp_std[i]):
            assert pd.isna(got["sd"][i])
        else:
            assert got["sd"][i] == pytest.approx(exp_std[i])


def test_flags_positive_part_and_sentinels(spark):
    df = spark.createDataFrame(
        [("Closed", -1, 365243), ("Active", 0, 5), (None, None, None)], "s string, x long, d long"
    )
    got = df.select(
        flag_unless_equal("s", "Closed"), flag_unless_negative("x"), positive_part(F.col("x")), sentinel_to_null("d")
    ).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, None), (1, 1, 0, 5), (1, 1, 0, None)]


def test_map_values_unknown_is_missing(spark):
    df = spark.createDataFrame([("X",), ("3",), ("z",), (None,)], "s string")
    got = [r[0] for r in df.select(map_values("s", {"X": 0.1, "3": 3.0})).collect()]
    assert got == [0.1, 3.0, None, None]
