"""Validation jobs over the labelled applications: folds, hold-outs, class
weights, a label-mean baseline scored with cross-validation, its error
analysis, and out-of-fold target encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators.folds import class_weights, shuffled_folds, stratified_folds, stratified_holdout
from rollwise.operators.metrics import fold_auc_report
from rollwise.operators.validation import LabelMeanScorer, error_analysis, fold_target_encoding
from rollwise.session import cut_lineage, output_dir
from rollwise.sources.sinks import write_table
from rollwise.sources.tables import Tables

KEY = "SK_ID_CURR"
LABEL = "TARGET"
BASELINE_CATEGORY = "ORGANIZATION_TYPE"
N_FOLDS = 5


def run_stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = Tables(spark, tables_dir).application_train.select(KEY, LABEL)
    return stratified_folds(train, LABEL, KEY, N_FOLDS).select(KEY, LABEL, "FOLD")


STRATIFIED_FOLDS_SQL = """
WITH r AS (SELECT SK_ID_CURR, TARGET, row_number() OVER (PARTITION BY TARGET ORDER BY SK_ID_CURR) - 1 AS r,
                  count(*) OVER (PARTITION BY TARGET) AS n FROM application_train),
q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT SK_ID_CURR, TARGET,
       CAST(CASE WHEN r < (q + 1) * rem THEN r // (q + 1) ELSE rem + (r - (q + 1) * rem) // greatest(q, 1) END + 1
            AS INTEGER) AS FOLD
FROM q
"""


def run_shuffled_folds(spark: SparkSession, tables_dir: str, seed: int = 1001, stratified: bool = False) -> DataFrame:
    train = Tables(spark, tables_dir).application_train.select(KEY, LABEL)
    return shuffled_folds(train, N_FOLDS, seed, stratified).select(KEY, LABEL, "STRATIFIED", "FOLD")


def run_stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = Tables(spark, tables_dir).application_train.select(KEY, LABEL)
    return stratified_holdout(train, 0.1).select(KEY, LABEL, "HOLDOUT")


def run_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = Tables(spark, tables_dir).application_train.select(KEY, LABEL)
    return class_weights(train).select(KEY, LABEL, "WEIGHT")


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE TARGET = 0) AS neg, count(*) FILTER (WHERE TARGET = 1) AS pos
           FROM application_train)
SELECT SK_ID_CURR, TARGET,
       CASE WHEN TARGET = 1 AND neg > 0 AND pos > 0 THEN neg / pos ELSE 1.0 END AS WEIGHT
FROM application_train, c
"""


def label_mean_predictions(train: DataFrame, test: DataFrame, column: str = BASELINE_CATEGORY) -> DataFrame:
    """Cross-validated label-mean scores over the stratified folds."""
    folded = cut_lineage(stratified_folds(train.select(KEY, LABEL, column), LABEL, KEY, N_FOLDS))
    return LabelMeanScorer(column, LABEL).cross_val(folded, test.select(KEY, column), N_FOLDS, key=KEY)


def run_cross_val_predict_label_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cross-validated label-mean scores and their fold AUC report."""
    t = Tables(spark, tables_dir)
    out = output_dir(spark, "cross_val_predict_label_mean")
    preds = write_table(label_mean_predictions(t.application_train, t.application_test), f"{out}/predictions")
    scored = preds.filter(F.col("DATASET") == "train").join(t.application_train.select(KEY, LABEL), KEY)
    write_table(fold_auc_report(scored, "SCORE", LABEL, "FOLD"), f"{out}/fold_auc")
    return preds


CROSS_VAL_PREDICT_LABEL_MEAN_SQL = (
    "WITH f AS (" + STRATIFIED_FOLDS_SQL + """),
t AS (SELECT a.SK_ID_CURR, a.ORGANIZATION_TYPE AS c, a.TARGET, f.FOLD FROM application_train a
      JOIN f ON a.SK_ID_CURR = f.SK_ID_CURR),
folds AS (SELECT DISTINCT FOLD AS k FROM t),
m AS (SELECT k, c, avg(TARGET::DOUBLE) AS m FROM t JOIN folds ON t.FOLD <> folds.k GROUP BY k, c),
p AS (SELECT k, avg(TARGET::DOUBLE) AS p FROM t JOIN folds ON t.FOLD <> folds.k GROUP BY k),
tr AS (SELECT t.SK_ID_CURR, 'train' AS DATASET, t.FOLD, coalesce(m.m, p.p) AS SCORE FROM t
       JOIN p ON p.k = t.FOLD LEFT JOIN m ON m.k = t.FOLD AND m.c IS NOT DISTINCT FROM t.c),
te AS (SELECT x.SK_ID_CURR, 'test' AS DATASET, NULL::INTEGER AS FOLD, avg(coalesce(m.m, p.p)) AS SCORE
       FROM application_test x CROSS JOIN p LEFT JOIN m ON m.k = p.k AND m.c IS NOT DISTINCT FROM x.ORGANIZATION_TYPE
       GROUP BY x.SK_ID_CURR)
SELECT * FROM tr UNION ALL SELECT * FROM te
"""
)


def run_error_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    preds = label_mean_predictions(t.application_train, t.application_test)
    scored = preds.filter(F.col("DATASET") == "train").join(t.application_train.select(KEY, LABEL), KEY)
    return error_analysis(scored).select(KEY, F.col(LABEL).cast("int"), "SCORE", "PREDICTED", "CORRECT", "ERROR_PERCENT")


ERROR_ANALYSIS_SQL = (
    "WITH s AS (" + CROSS_VAL_PREDICT_LABEL_MEAN_SQL + """),
d AS (SELECT a.SK_ID_CURR, a.TARGET, s.SCORE, CASE WHEN s.SCORE >= 0.5 THEN 1 ELSE 0 END AS PREDICTED
      FROM application_train a JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR AND s.DATASET = 'train'),
e AS (SELECT *, CASE WHEN PREDICTED = TARGET THEN 1 ELSE 0 END AS CORRECT FROM d)
SELECT *, 100.0 * avg(1 - CORRECT) OVER () AS ERROR_PERCENT FROM e
"""
)


def run_fold_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rollwise.plans.application import TARGET_ENCODED_COLUMNS

    t = Tables(spark, tables_dir)
    train = t.application_train.select(KEY, LABEL, *TARGET_ENCODED_COLUMNS)
    folded = cut_lineage(stratified_folds(train, LABEL, KEY, N_FOLDS))
    return fold_target_encoding(folded, t.application_test, TARGET_ENCODED_COLUMNS, N_FOLDS, key=KEY)


def _fold_target_encoding_sql() -> str:
    from rollwise.plans.application import TARGET_ENCODED_COLUMNS as cols

    parts = ["WITH f AS (" + STRATIFIED_FOLDS_SQL + ")",
             "t AS (SELECT a.*, f.FOLD FROM application_train a JOIN f ON a.SK_ID_CURR = f.SK_ID_CURR)",
             "ks AS (SELECT DISTINCT FOLD AS k FROM t)",
             "pr AS (SELECT k, avg(TARGET::DOUBLE) AS p FROM t JOIN ks ON t.FOLD <> ks.k GROUP BY k)",
             "pa AS (SELECT avg(TARGET::DOUBLE) AS p FROM t)"]
    for i, c in enumerate(cols):
        parts.append(f"o{i} AS (SELECT k, {c} AS v, count(*) AS n, avg(TARGET::DOUBLE) AS m FROM t JOIN ks "
                     f"ON t.FOLD <> ks.k GROUP BY k, {c})")
        parts.append(f"a{i} AS (SELECT {c} AS v, count(*) AS n, avg(TARGET::DOUBLE) AS m FROM t GROUP BY {c})")

    def enc(alias, prior):
        w = f"(1 / (1 + exp(-({alias}.n - 1))))"
        return f"CASE WHEN {alias}.n IS NULL THEN {prior} ELSE {w} * {alias}.m + (1 - {w}) * {prior} END"

    tr_cols = ", ".join(f"{enc(f'o{i}', 'pr.p')} AS {c}_TE" for i, c in enumerate(cols))
    tr_joins = " ".join(f"LEFT JOIN o{i} ON o{i}.k = t.FOLD AND o{i}.v IS NOT DISTINCT FROM t.{c}" for i, c in enumerate(cols))
    te_cols = ", ".join(f"{enc(f'a{i}', 'pa.p')} AS {c}_TE" for i, c in enumerate(cols))
    te_joins = " ".join(f"LEFT JOIN a{i} ON a{i}.v IS NOT DISTINCT FROM x.{c}" for i, c in enumerate(cols))
    return (
        ",\n".join(parts)
        + f"\nSELECT t.SK_ID_CURR, t.FOLD, {tr_cols} FROM t JOIN pr ON pr.k = t.FOLD {tr_joins}"
        + f"\nUNION ALL SELECT x.SK_ID_CURR, NULL::INTEGER, {te_cols} FROM application_test x CROSS JOIN pa {te_joins}"
    )


FOLD_TARGET_ENCODING_SQL = _fold_target_encoding_sql()
