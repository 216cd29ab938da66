"""Learners recover a planted signal without leaking labels across folds."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from rollwise.operators.folds import stratified_folds
from rollwise.operators.validation import LabelMeanScorer

NAMES = ["x1", "x2", "x3", "x4"]


def _planted(spark, permute: bool):
    # Made-up rows: the label depends on x1 and x2 only.
    rng = np.random.default_rng(0)
    n = 600
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.7, size=n) > 0.8).astype(int)
    if permute:
        y = rng.permutation(y)
    pdf = pd.DataFrame(x, columns=["x1", "x2", "x3", "x4"])
    pdf["SK_ID_CURR"] = np.arange(n)
    pdf["TARGET"] = y
    return spark.createDataFrame(pdf)


def _made_up(n: int = 400) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 3)).astype(np.float32)
    x[rng.random((n, 3)) < 0.2] = np.nan
    y = ((np.nan_to_num(x[:, 0], nan=2.0) > 0.5) ^ (rng.random(n) < 0.1)).astype(int)
    return x, y, np.arange(n) % 4 == 0


def test_label_mean_cross_validation_never_sees_its_own_label(spark):
    # Made-up rows: every category holds one row, so an out-of-fold model
    # cannot know the row's own label and must fall back to the fold prior.
    rows = [(i, f"c{i}", i % 2) for i in range(50)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, ORGANIZATION_TYPE string, TARGET int")
    folded = stratified_folds(df, k=5)
    preds = LabelMeanScorer("ORGANIZATION_TYPE").cross_val(folded, df.limit(0), 5)
    scores = preds.filter(F.col("DATASET") == "train").join(folded, "SK_ID_CURR").collect()
    for r in scores:
        assert 0.3 < r["SCORE"] < 0.7
