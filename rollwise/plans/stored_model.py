"""A scoring model that is fitted once and later scores applications as they arrive.

One folder holds all that was learned: the code of every category value, mean and deviation
of every number, and the boosted trees. Scoring reads nothing else, so a row's score does not
depend on the rows beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators.boosting import Preset, fit_folds, score_folds, take_sample, vectors
from rollwise.operators.encode import CodeModel, fit_label_codes, string_columns
from rollwise.operators.folds import stratified_holdout
from rollwise.operators.models import feature_columns
from rollwise.session import cut_lineage, output_dir
from rollwise.sources.sinks import write_table
from rollwise.sources.tables import Tables

KEY, LABEL = "SK_ID_CURR", "TARGET"
PRESET = Preset("stored", 2_000, 0.03, 6, 0.8, 0.5, leaves=16)


def encode(rows: DataFrame, folder: str, keep: list[str]) -> DataFrame:
    """Feature arrays by the codes and scales stored in ``folder``, in their order.

    Missing numbers become the mean, infinite ones too; missing and unknown category values
    have no code.
    """
    spark = rows.sparkSession
    scales = spark.read.parquet(f"{folder}/scales").orderBy("POSITION").collect()  # one row for each column
    texts = [s["COLUMN_NAME"] for s in scales if s["MEAN"] is None and s["TEXT"]]
    coded = CodeModel(texts, spark.read.parquet(f"{folder}/codes")).transform(rows)
    columns = {}
    for s in scales:
        x = F.col(f"`{s['COLUMN_NAME']}`")
        if s["TEXT"]:
            columns[s["COLUMN_NAME"]] = F.when(x >= 0, x.cast("double"))
        else:
            x = x.cast("double")
            present = F.when(F.abs(x) < F.lit(float("inf")), x)
            columns[s["COLUMN_NAME"]] = (F.coalesce(present, F.lit(s["MEAN"])) - F.lit(s["MEAN"])) / F.lit(s["DEVIATION"] or 1.0)
    return vectors(coded.select(*keep, *(x.alias(c) for c, x in columns.items())), list(columns), keep)


def fit_stored_model(rows: DataFrame, folder: str, preset: Preset = PRESET) -> None:
    """Learn codes, scales and trees from labelled rows and store them in the new folder ``folder``.

    All columns but the key and the label are features. A tenth of the rows ends the training.
    """
    spark = rows.sparkSession
    texts, numbers = string_columns(rows), feature_columns(rows, [KEY, LABEL])
    write_table(fit_label_codes(rows, texts).codes, f"{folder}/codes")
    finite = {c: F.when(F.abs(F.col(c).cast("double")) < F.lit(float("inf")), F.col(c).cast("double")) for c in numbers}
    found = rows.agg(*(F.struct(F.avg(x), F.stddev_pop(x)).alias(c) for c, x in finite.items())).first()
    scales = [(i, c, c in texts, *(found[c] if c in finite else (None, None))) for i, c in enumerate([*numbers, *texts])]
    write_table(spark.createDataFrame(scales, "POSITION int, COLUMN_NAME string, TEXT boolean, MEAN double, DEVIATION double"), f"{folder}/scales")
    placed = rows.join(stratified_holdout(rows.select(KEY, LABEL), 0.1, seed=7).select(KEY, "HOLDOUT"), KEY)
    sample = take_sample(cut_lineage(encode(placed, folder, [KEY, LABEL, "HOLDOUT"])), KEY, LABEL, ["HOLDOUT"])
    write_table(fit_folds(spark, sample, preset, [1], fold="HOLDOUT"), f"{folder}/model")


def score_stored_model(rows: DataFrame, folder: str) -> DataFrame:
    """(SK_ID_CURR, SCORE) for any applications, from the state in ``folder`` alone."""
    model = rows.sparkSession.read.parquet(f"{folder}/model").collect()  # one model
    features = encode(rows.withColumn("FOLD", F.lit(1)), folder, [KEY, "FOLD"])
    return score_folds(features, model, KEY).select(KEY, "SCORE")


def run_stored_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on nine tenths of the labelled applications, then score the rest and the unlabelled ones."""
    t, out = Tables(spark, tables_dir), output_dir(spark, "stored_model_scoring")
    parts = cut_lineage(stratified_holdout(t.application_train.select(KEY, LABEL), 0.1).select(KEY, "HOLDOUT"))
    train = t.application_train.join(parts, KEY)
    fit_stored_model(train.filter("HOLDOUT = 0").drop("HOLDOUT"), f"{out}/state")
    held = train.filter("HOLDOUT = 1").drop("HOLDOUT").withColumn("DATASET", F.lit("holdout"))
    new = held.unionByName(t.application_test.withColumn("DATASET", F.lit("test")), allowMissingColumns=True)
    scores = score_stored_model(new.drop(LABEL, "DATASET"), f"{out}/state")
    return write_table(new.select(KEY, "DATASET", F.col(LABEL).cast("int").alias(LABEL)).join(scores, KEY), f"{out}/predictions")
