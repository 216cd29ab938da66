"""Profiles, encoders and folds against brute-force pandas on the test tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rollwise.operators.encode import fit_factorize, fit_label_codes, fit_one_hot, fit_vocabulary, target_encode
from rollwise.operators.folds import class_weights, shuffled_folds, stratified_folds, stratified_holdout
from tests.conftest import data_root


def _odd(spark, name):
    return spark.read.parquet(os.path.join(data_root(), "odd", f"{name}.parquet"))


def test_one_hot_vocabulary_order_and_collisions(spark):
    df = spark.createDataFrame([("b", "x"), ("a b", None), ("Z", "x")], "c1 string, c2 string")
    model = fit_one_hot(df, nan_indicator=True)
    names = [n for _, _, n in model.indicators()]
    assert names == ["c1_Z", "c1_a b", "c1_b", "c1_nan", "c2_x", "c2_nan"]
    out = model.transform(df).collect()
    assert [r["c2_nan"] for r in out] == [0, 1, 0]
    # Values that differ in case only are indicators of their own.
    both = fit_one_hot(spark.createDataFrame([("Cash",), ("cash",)], "c string"), nan_indicator=False)
    assert [n for _, _, n in both.indicators()] == ["c_Cash", "c_cash"]
    # The value 'nan' and the indicator of missing values would share a name.
    with pytest.raises(ValueError, match="c_nan"):
        fit_one_hot(spark.createDataFrame([("nan",), (None,)], "c string"))


def test_encoders_take_many_categories(spark):
    rows = spark.range(20_000).select(F.format_string("v%05d", "id").alias("v"), (F.col("id") % 2).cast("int").alias("TARGET"))
    assert len(fit_vocabulary(rows, ["v"])["v"]) == 20_000
    coded = fit_label_codes(rows, ["v"]).transform(rows.withColumn("own", F.substring("v", 2, 5).cast("int")))
    assert coded.filter("v = own").count() == 20_000
    factorized = fit_factorize(rows, ["v"], [-F.substring("v", 2, 5).cast("int")])
    assert factorized.codes.filter("CODE = 19999 - cast(substring(VALUE, 2, 5) as int)").count() == 20_000
    assert target_encode(rows, rows, ["v"]).filter("v_TE > 0.5").count() == 10_000


def test_label_codes_are_gapless_and_missing_is_minus_one(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "c string")
    model = fit_label_codes(df)
    assert {tuple(r) for r in model.codes.collect()} == {("c", "a", 0), ("c", "b", 1)}
    assert sorted(r["c"] for r in model.transform(df).collect()) == [-1, 0, 1, 1]


def test_target_encoding_uses_smoothed_formula(spark):
    train = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), (None, 0)], "c string, TARGET int")
    test = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    got = [r["c_TE"] for r in target_encode(train, test, ["c"]).collect()]
    p = 0.5
    w2 = 1 / (1 + math.exp(-(2 - 1)))
    w1 = 1 / (1 + math.exp(-(1 - 1)))
    assert got[0] == pytest.approx(w2 * 0.5 + (1 - w2) * p)
    assert got[1] == pytest.approx(p)
    assert got[2] == pytest.approx(w1 * 0.0 + (1 - w1) * p)


def test_folds_laws(spark):
    df = _odd(spark, "application_train").select("SK_ID_CURR", "TARGET")
    strat = stratified_folds(df).toPandas()
    assert len(strat) == df.count() and strat.SK_ID_CURR.is_unique
    for _, part in strat.groupby("TARGET"):
        sizes = part.FOLD.value_counts()
        assert sizes.max() - sizes.min() <= 1 and set(sizes.index) <= set(range(1, 6))
        ordered = part.sort_values("SK_ID_CURR").FOLD.to_numpy()
        assert (np.diff(ordered) >= 0).all()
    a = shuffled_folds(df, seed=1001).toPandas().set_index("SK_ID_CURR").FOLD
    b = shuffled_folds(df.repartition(7), seed=1001).toPandas().set_index("SK_ID_CURR").FOLD
    assert a.sort_index().equals(b.sort_index())
    sizes = a.value_counts()
    assert sizes.max() - sizes.min() <= 1
    hold = stratified_holdout(df, 0.1).toPandas()
    for _, part in hold.groupby("TARGET"):
        assert math.floor(0.1 * len(part)) <= part.HOLDOUT.sum() <= math.ceil(0.1 * len(part))
    w = class_weights(df).toPandas()
    assert w.loc[w.TARGET == 1, "WEIGHT"].sum() == pytest.approx((w.TARGET == 0).sum())


def test_vocabulary_table_numbers_indicators_across_columns(spark):
    from rollwise.operators.encode import vocabulary_table

    df = spark.createDataFrame([("b", None, "x"), ("B", None, "y "), (None, None, "é"), ("b", None, "y")], "t string, none string, u string")
    found = sorted(map(tuple, vocabulary_table(df, ["t", "none", "u"]).collect()), key=lambda r: r[3])
    assert found == [
        ("t", "B", "t_B", 1), ("t", "b", "t_b", 2), ("t", None, "t_nan", 3), ("none", None, "none_nan", 4),
        ("u", "x", "u_x", 5), ("u", "y", "u_y", 6), ("u", "y ", "u_y ", 7), ("u", "é", "u_é", 8), ("u", None, "u_nan", 9),
    ]
    with pytest.raises(ValueError, match="collide"):
        vocabulary_table(spark.createDataFrame([("nan",)], "t string"), ["t"])
