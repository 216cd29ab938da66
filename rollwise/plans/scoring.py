"""Scoring jobs: cross-validated learners on the joined feature tables,
prediction files, fold AUC reports and feature importances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.operators.boosting import Preset, fit_folds, score_folds, take_sample, vectors
from rollwise.operators.encode import standard_scale
from rollwise.operators.folds import shuffled_folds, stratified_folds, stratified_holdout
from rollwise.operators.metrics import fold_auc_report
from rollwise.operators.models import (
    FEATURES,
    cross_val_estimator,
    cross_val_scores,
    feature_columns,
    feature_vectors,
    fit_each,
    forest,
    probability_of_one,
    small_network,
    without_each_fold,
)
from rollwise.operators.profile import pairwise_correlation, prune_correlated
from rollwise.operators.search import draw_candidates, random_search
from rollwise.plans import application, assemble, bureau, history
from rollwise.session import cut_lineage, output_dir
from rollwise.sources.sinks import path_exists, prediction_file_name, write_table
from rollwise.sources.tables import Tables

KEY = "SK_ID_CURR"
LABEL = "TARGET"
N_FOLDS = 5

# Parameter sets of the boosted scoring jobs: trees, learning rate, depth, row and column sample.
DEEP_SLOW = Preset("boosted_cv", 10_000, 0.02, 8, 0.87, 0.95)
WEIGHTED_STUMPS = Preset("weighted_stumps", 5_000, 0.1, 1, 0.5, 0.2, class_weighted=True)
PRUNED_WEIGHTED = Preset("pruned_weighted", 50_000, 1.0, 8, 0.895, 0.643, leaves=20, min_rows=224, l1=10, l2=10, class_weighted=True)
SINGLE_RUN = Preset("single_run", 10_000, 0.02, 8, 0.87, 0.95, leaves=34, min_weight=39.3)
FIRST_LAYER = Preset("first_layer", 1_000, 0.03, 7, 0.75, 0.68, l2=1)


def median_auc(report: DataFrame) -> float:
    """The median fold AUC of a fold report (a handful of rows)."""
    row = report.filter(F.col("SCOPE") == "median").first()
    return float(row["AUC"]) if row and row["AUC"] is not None else float("nan")


def write_predictions(model: str, train: DataFrame, test: DataFrame, report: DataFrame, out_dir: str) -> DataFrame:
    """Write train and test score files (header SK_ID_CURR,TARGET) named after the
    model and its median fold AUC; return SPLIT, FILE_NAME, ROWS."""
    spark = train.sparkSession
    median = median_auc(report)
    rows = []
    for split, df in (("train", train), ("test", test)):
        name = prediction_file_name(model, split, median)
        out = df.select(KEY, F.col("SCORE").alias(LABEL))
        out.write.option("header", True).csv(f"{out_dir}/{name}")
        rows.append((split, name, spark.read.option("header", True).csv(f"{out_dir}/{name}").count()))
    return spark.createDataFrame(rows, "SPLIT string, FILE_NAME string, ROWS bigint")


def _finish(spark: SparkSession, name: str, preds: DataFrame, train_labels: DataFrame, out_dir: str) -> DataFrame:
    """Store predictions, the fold AUC report and the prediction files."""
    stored = write_table(preds, f"{out_dir}/predictions")
    scored = stored.filter(F.col("DATASET") == "train").join(train_labels, KEY)
    report = write_table(fold_auc_report(scored, "SCORE", LABEL, "FOLD"), f"{out_dir}/fold_auc")
    write_predictions(
        name, stored.filter(F.col("DATASET") == "train"), stored.filter(F.col("DATASET") == "test"), report,
        f"{out_dir}/files",
    )
    return stored


def boosted_scoring(
    table: DataFrame, preset: Preset, out_dir: str, exclude: Sequence[str] = (), folds: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Cross-validated boosted trees over a joined feature table; returns scores and importances.

    Labelled rows are scored by the model that did not see their fold, the others by the
    mean of all models. Importance is the gain of all splits on a feature. ``table`` is read
    once, so it needn't be stored; folds are joined to the stored features.
    """
    spark = table.sparkSession
    features = [c for c in feature_columns(table, [KEY, LABEL]) if c not in set(exclude)]
    stored = write_table(vectors(table, features, [KEY, LABEL]), f"{out_dir}/features")
    labels = stored.filter(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    folds = stratified_folds(labels, LABEL, KEY, N_FOLDS) if folds is None else folds
    rows = stored.join(write_table(folds.select(KEY, "FOLD"), f"{out_dir}/folds"), KEY, "left")
    sample = take_sample(rows.filter(F.col(LABEL).isNotNull()), KEY, LABEL, ["FOLD"])
    models = write_table(fit_folds(spark, sample, preset, range(1, N_FOLDS + 1)), f"{out_dir}/models").collect()
    gains = [(name, m["MODEL"], gain) for m in models for name, gain in zip(features, m["GAIN"])]
    importances = write_table(spark.createDataFrame(gains, "FEATURE string, FOLD int, IMPORTANCE double"), f"{out_dir}/importances")
    scores = score_folds(rows, models, KEY)
    scores = scores.select(KEY, F.when(F.col("FOLD").isNull(), "test").otherwise("train").alias("DATASET"), "FOLD", "SCORE")
    return _finish(spark, preset.name, scores, labels, out_dir), importances


def run_boosted_cv_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = assemble.training_table(Tables(spark, tables_dir))
    return boosted_scoring(table, DEEP_SLOW, output_dir(spark, "boosted_cv_scoring"))[0]


def run_weighted_boosted_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = assemble.training_table(Tables(spark, tables_dir))
    return boosted_scoring(table, WEIGHTED_STUMPS, output_dir(spark, "weighted_boosted_scoring"))[0]


def correlated_features(table: DataFrame, features: list[str]) -> DataFrame:
    """Feature columns that a later feature column correlates with at >= 1 - 1e-12."""
    return prune_correlated(pairwise_correlation(table, features), threshold=1.0, slack=1e-12)


def run_pruned_boosted_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "pruned_boosted_scoring")
    table = write_table(assemble.training_table(Tables(spark, tables_dir)), f"{out}/table")
    features = feature_columns(table, [KEY, LABEL])
    dropped = write_table(correlated_features(table, features), f"{out}/dropped_features")
    names = [r["COLUMN_NAME"] for r in dropped.select("COLUMN_NAME").collect()]
    return boosted_scoring(table, PRUNED_WEIGHTED, out, exclude=names)[0]


# --- the single-run job and its importances -----------------------------------------


def single_run_table(t: Tables) -> DataFrame:
    """Simpler application features joined to the five wide rollups."""
    base = application.application_features_simple(t.application_train, t.application_test)
    rollups = [
        bureau.credit_history_rollup(t.bureau, t.bureau_balance),
        history.previous_application_features(t.previous_application),
        history.monthly_balance_features(t.pos_cash_balance),
        history.installment_features(t.installments_payments),
        history.card_balance_features(t.credit_card_balance),
    ]
    return assemble.join_feature_tables(base, rollups)


def single_run(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    table = write_table(single_run_table(t), f"{out_dir}/wide_table")
    train = table.filter(F.col(LABEL).isNotNull())
    folds = shuffled_folds(train.select(KEY, LABEL), N_FOLDS, seed=1001, stratified=False)
    preds, importances = boosted_scoring(table, SINGLE_RUN, out_dir, folds=folds)
    submission = preds.filter(F.col("DATASET") == "test").select(KEY, F.col("SCORE").alias(LABEL))
    submission.write.option("header", True).csv(f"{out_dir}/submission")
    return preds, importances


def run_single_run_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds, _ = single_run(spark, tables_dir, output_dir(spark, "single_run_scoring"))
    return preds


def top_features(importances: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` features with the highest mean importance and their per-fold rows.

    Ranked by mean importance, ties by name; the ranking table has one row per
    feature, so only its top ``k`` rows are joined back (broadcast, bounded by ``k``).
    """
    means = importances.groupBy("FEATURE").agg(F.avg("IMPORTANCE").alias("_mean"))
    top = means.orderBy(F.desc("_mean"), F.asc("FEATURE")).limit(k)
    # ``top`` holds at most k rows, so this window runs on k rows.
    ranked = top.withColumn("RANK", F.row_number().over(Window.orderBy(F.desc("_mean"), F.asc("FEATURE"))))
    return importances.join(F.broadcast(ranked.select("FEATURE", "RANK")), "FEATURE").select(
        "FEATURE", F.col("FOLD").cast("int"), "IMPORTANCE", F.col("RANK").cast("int")
    )


def run_feature_importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "feature_importance_report")
    _, importances = single_run(spark, tables_dir, out)
    return top_features(importances, 40)


# --- baseline forest -------------------------------------------------------------------


def baseline_forest_scores(t: Tables, out: str) -> DataFrame:
    """Randomized trees on the label-encoded, mean-imputed table: three stratified
    folds, then a model fitted on all training rows scores the test rows."""
    table = cut_lineage(application.baseline_table(t.application_train, t.application_test))
    train = table.filter(F.col("dataset") == 0)
    test = table.filter(F.col("dataset") == 1)
    features = [c for c in table.columns if c not in (KEY, LABEL, "dataset")]
    folds = stratified_folds(train.select(KEY, LABEL), LABEL, KEY, 3)
    train = train.join(folds.select(KEY, "FOLD"), KEY)
    train_vec, test_vec = feature_vectors(train, test, features, [KEY, LABEL, "FOLD"])
    train_vec = cut_lineage(train_vec.withColumn(LABEL, F.col(LABEL).cast("double")))
    *models, final = fit_each(forest(), [*without_each_fold(train_vec, 3), train_vec])
    oof = cross_val_scores(train_vec, test_vec, models).filter(F.col("DATASET") == "train")
    test_scores = probability_of_one(final.transform(test_vec)).select(
        KEY, F.lit("test").alias("DATASET"), F.lit(None).cast("int").alias("FOLD"), "SCORE"
    )
    return _finish(t.spark, "forest_baseline", oof.unionByName(test_scores), train.select(KEY, LABEL), out)


def run_baseline_forest_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_forest_scores(Tables(spark, tables_dir), output_dir(spark, "baseline_forest_scoring"))


# --- loan-level history model --------------------------------------------------------------


def history_model_scores(balance: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """Score loans from their scaled month history and risk score.

    Folds are drawn per applicant, so all loans of an applicant share a fold;
    each fold's loans are scored by a network fitted on the other folds'
    labelled loans, and test loans get the mean over the k networks.
    """
    loans = balance.filter(F.col(KEY).isNotNull())
    month_cols = [c for c in loans.columns if c.isdigit()]
    features = month_cols + ["RISK_SCORE"]
    scaled = standard_scale(loans, features)
    applicants = scaled.filter(F.col("TRAIN") == 1).select(KEY).distinct().withColumn(LABEL, F.lit(0))
    folds = shuffled_folds(applicants, k, seed=seed).select(KEY, "FOLD")
    labelled = scaled.filter(F.col("TRAIN") == 1).join(folds, KEY)
    unlabelled = scaled.filter(F.col("TRAIN") == 0)
    keep = [KEY, "SK_ID_BUREAU", LABEL, "FOLD"]
    train_vec, test_vec = feature_vectors(labelled, unlabelled, features, keep)
    train_vec = cut_lineage(train_vec.withColumn(LABEL, F.col(LABEL).cast("double")))
    test_vec = cut_lineage(test_vec)
    net = small_network(len(features), 32, seed)
    preds, tests = [], []
    for f, model in enumerate(fit_each(net, without_each_fold(train_vec, k)), 1):
        held = probability_of_one(model.transform(train_vec.filter(F.col("FOLD") == f)), "predict")
        preds.append(held.select(KEY, "SK_ID_BUREAU", "predict"))
        tests.append(probability_of_one(model.transform(test_vec), "predict").select(KEY, "SK_ID_BUREAU", "predict"))
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    stacked = tests[0]
    for p in tests[1:]:
        stacked = stacked.unionByName(p)
    test_scores = stacked.groupBy(KEY, "SK_ID_BUREAU").agg(F.avg("predict").alias("predict"))
    return out.unionByName(test_scores)


def history_scores(t: Tables, out: str) -> tuple[DataFrame, DataFrame]:
    """Stored scores of all loans with an applicant, and each applicant's highest."""
    balance = write_table(bureau.balance_history(t.bureau_balance, t.bureau, t.application_train), f"{out}/balance")
    scores = write_table(history_model_scores(balance), f"{out}/loan_scores")
    per_applicant = scores.groupBy(KEY).agg(F.max("predict").alias("MAX_LOAN_PREDICT"))
    return scores, write_table(per_applicant, f"{out}/applicant_feature")


def run_history_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_scores(Tables(spark, tables_dir), output_dir(spark, "history_model_scoring"))[0]


# --- second layer --------------------------------------------------------------------------


def stacked_scores(base: DataFrame, out: str) -> DataFrame:
    """Combine the first-layer scores BOOSTED, FOREST and HISTORY of each application into SCORE.

    A logistic regression takes nothing but their log-odds; a missing one counts as the mean of
    the labelled rows. Folds and averaging are those of the first layer.
    """
    inputs = ["BOOSTED", "FOREST", "HISTORY"]
    bounded = {c: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), c)) for c in inputs}
    odds = cut_lineage(base.select(KEY, LABEL, "FOLD", *(F.when(F.col(c).isNotNull(), F.log(x / (1 - x))).alias(c) for c, x in bounded.items())))
    train, test = feature_vectors(*assemble.split_by_label(odds), inputs, [KEY, LABEL, "FOLD"])
    second = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=1e-3)
    scores = cross_val_estimator(train.withColumn(LABEL, F.col(LABEL).cast("double")), test, second, N_FOLDS)
    return write_table(scores.drop("FOLD").join(base.drop(LABEL), KEY).select(KEY, "DATASET", "FOLD", *inputs, "SCORE"), f"{out}/scores")


def run_stacked_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-layer scores of three models and the second-layer score of every application."""
    t, out = Tables(spark, tables_dir), output_dir(spark, "stacked_scoring")
    table = write_table(assemble.training_table(t), f"{out}/table")
    boosted, _ = boosted_scoring(table, FIRST_LAYER, f"{out}/boosted")
    forests = baseline_forest_scores(t, f"{out}/forest").select(KEY, F.col("SCORE").alias("FOREST"))
    _, history = history_scores(t, f"{out}/history")
    base = table.select(KEY, LABEL).join(boosted.select(KEY, "FOLD", F.col("SCORE").alias("BOOSTED")), KEY)
    base = base.join(forests, KEY, "left").join(history.select(KEY, F.col("MAX_LOAN_PREDICT").alias("HISTORY")), KEY, "left")
    stored = stacked_scores(cut_lineage(base), out)
    _finish(spark, "stacked", stored.select(KEY, "DATASET", "FOLD", "SCORE"), table.filter(F.col(LABEL).isNotNull()).select(KEY, LABEL), f"{out}/final")
    return stored


# --- kernel projection --------------------------------------------------------------------


def kernel_projection(train: DataFrame, frequencies: int = 256, components: int = 2, seed: int = 7) -> DataFrame:
    """Two kernel principal components (RBF) of every labelled application.

    Random Fourier features stand in for the kernel: the inner product of two rows'
    features approaches their kernel value as ``frequencies`` grows. The frequencies
    come from the seed alone, not from a sample of rows. Spark ML's PCA then finds the
    components over all rows. Keys and the label are not features.
    """
    import numpy as np
    import pandas as pd

    features = feature_columns(train, [KEY, LABEL])
    scaled = standard_scale(train.select(KEY, LABEL, *features), features)
    filled = scaled.fillna(0.0, subset=features)
    rng = np.random.default_rng(seed)
    directions = rng.normal(scale=np.sqrt(2.0 / max(len(features), 1)), size=(len(features), frequencies))
    phases = rng.uniform(0, 2 * np.pi, frequencies)

    def mapper(batches):
        for pdf in batches:
            z = np.sqrt(2.0 / frequencies) * np.cos(pdf[features].to_numpy(dtype="float64") @ directions + phases)
            yield pd.DataFrame({KEY: pdf[KEY], LABEL: pdf[LABEL], "_z": list(z)})

    mapped = filled.mapInPandas(mapper, f"{KEY} bigint, {LABEL} int, _z array<double>")
    vectors = mapped.select(KEY, LABEL, array_to_vector("_z").alias(FEATURES))
    projected = PCA(k=components, inputCol=FEATURES, outputCol="_pc").fit(vectors).transform(vectors)
    arr = vector_to_array(F.col("_pc"))
    return projected.select(KEY, LABEL, *[arr.getItem(i).alias(f"PC{i + 1}") for i in range(components)])


def run_kernel_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kernel_projection(Tables(spark, tables_dir).application_train)


# --- random search ---------------------------------------------------------------------


def random_search_tuning(table: DataFrame, folder: str, n_candidates: int = 200) -> DataFrame:
    """Rank boosted-tree parameters on a joined feature table and refit the best on all labelled rows.

    A tenth of each class ends the training of every candidate, the rest is split into three
    stratified folds. Run again with the same ``folder``, a stopped search goes on from its
    stored scores. The refit takes as many rounds as its held-out rows called for.
    """
    spark = table.sparkSession
    labelled = cut_lineage(vectors(table.filter(F.col(LABEL).isNotNull()), feature_columns(table, [KEY, LABEL]), [KEY, LABEL]))
    labels = cut_lineage(labelled.select(KEY, LABEL))
    held = cut_lineage(stratified_holdout(labels, 0.1).select(KEY, "HOLDOUT"))
    folds = stratified_folds(labels.join(held.filter("HOLDOUT = 0"), KEY), LABEL, KEY, 3).select(KEY, "FOLD")
    placed = cut_lineage(held.join(folds, KEY, "left").withColumn("FOLD", F.coalesce("FOLD", F.lit(0))))
    sample = take_sample(labelled.join(placed, KEY), KEY, LABEL, ["FOLD", "HOLDOUT"])
    trials = random_search(spark, sample, f"{folder}/ledger", n_candidates)
    best = draw_candidates(n_candidates, 42)[trials.filter("RANK = 1").first()["TRIAL"] - 1].preset()
    rounds = fit_folds(spark, sample, best, [1], fold="HOLDOUT").first()["ROUNDS"]
    whole = replace(best, max_trees=rounds, patience=rounds)
    if not path_exists(spark, f"{folder}/best_model"):
        write_table(fit_folds(spark, sample, whole, [-1]), f"{folder}/best_model")  # no row is in fold -1, so none is left out
    return trials


def run_random_search_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "random_search_tuning")
    trials = random_search_tuning(assemble.training_table(Tables(spark, tables_dir)), out)
    return write_table(trials, f"{out}/trials")
