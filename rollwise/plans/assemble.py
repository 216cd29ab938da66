"""Assembling and storing feature tables.

``training_table`` joins the per-applicant feature tables to the application
features, one row per application. Every feature table is an aggregate keyed
by ``SK_ID_CURR``, so its output is already hash-partitioned by that key and
the joins only shuffle the application side.

``staged_feature_build`` stores the seven feature tables in dependency order.
Each table is published atomically (written to a staging folder, then
renamed), and tables already published are skipped, so a build stopped at any
point resumes without redoing finished work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators.encode import check_unique_names
from rollwise.operators.profile import numeric_columns, pairwise_correlation
from rollwise.plans import application, bureau, history
from rollwise.sources.sinks import path_exists, read_feature_csv, write_feature_csv, write_table
from rollwise.sources.tables import Tables
from rollwise.session import output_dir

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def join_feature_tables(base: DataFrame, tables: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join per-key feature tables to ``base``; missing history stays missing."""
    names = list(base.columns)
    for t in tables:
        check_unique_names([c for c in t.columns if c != key], names)
        names += [c for c in t.columns if c != key]
    out = base
    for t in tables:
        out = out.join(t, key, "left")
    return out


def feature_tables(t: Tables) -> dict[str, DataFrame]:
    """The per-applicant history feature tables of the staged pipeline."""
    scores, _ = bureau.loan_risk_table(t.bureau_balance)
    return {
        "credit_history_features": bureau.credit_history_features(t.bureau, scores),
        "previous_application_features": history.previous_application_features(t.previous_application),
        "monthly_balance_features": history.monthly_balance_features(t.pos_cash_balance),
        "installment_features": history.installment_features(t.installments_payments),
        "card_balance_features": history.card_balance_features(t.credit_card_balance),
    }


def training_table(t: Tables) -> DataFrame:
    """Application features joined to the five history feature tables."""
    base = application.application_features(t.application_train, t.application_test)
    return join_feature_tables(base, list(feature_tables(t).values()))


def split_by_label(df: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """Rows with a label (train) and without (test)."""
    return df.filter(F.col(label).isNotNull()), df.filter(F.col(label).isNull())


def run_training_table(spark: SparkSession, tables_dir: str, with_correlation: bool = False) -> DataFrame:
    """Build and store the table (and optionally correlations), return it.

    It is written once; the labelled rows and the others lie in folders of their own, ``PART=train`` and ``PART=test``.
    """
    table = training_table(Tables(spark, tables_dir))
    out = output_dir(spark, "training_table")
    part = F.when(F.col(LABEL).isNull(), "test").otherwise("train")
    stored = write_table(table.withColumn("PART", part), f"{out}/all", partition_by=["PART"]).drop("PART")
    if with_correlation:
        cols = numeric_columns(stored, exclude=[KEY])
        write_table(pairwise_correlation(stored, cols), f"{out}/correlations")
    return stored


# --- staged build ------------------------------------------------------------------


@dataclass(frozen=True)
class Stage:
    name: str
    key: str
    build: Callable[[Tables, dict[str, DataFrame]], DataFrame]


def _balance_history(t: Tables, done: dict[str, DataFrame]) -> DataFrame:
    return bureau.balance_history(t.bureau_balance, t.bureau, t.application_train)


def _credit_history(t: Tables, done: dict[str, DataFrame]) -> DataFrame:
    # Loan scores come from the stored balance history, built first.
    scores = done["balance_history"].select(bureau.LOAN, "RISK_SCORE")
    return bureau.credit_history_features(t.bureau, scores)


STAGES = [
    Stage("balance_history", "SK_ID_BUREAU", _balance_history),
    Stage("credit_history_features", KEY, _credit_history),
    Stage("previous_application_features", KEY, lambda t, d: history.previous_application_features(t.previous_application)),
    Stage("monthly_balance_features", KEY, lambda t, d: history.monthly_balance_features(t.pos_cash_balance)),
    Stage("installment_features", KEY, lambda t, d: history.installment_features(t.installments_payments)),
    Stage("card_balance_features", KEY, lambda t, d: history.card_balance_features(t.credit_card_balance)),
    Stage("application_features", KEY, lambda t, d: application.application_features(t.application_train, t.application_test)),
]


def staged_feature_build(
    spark: SparkSession, tables_dir: str, build_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Build and store the feature tables under ``build_dir`` in dependency order.

    A table already published there is read back instead of rebuilt.
    ``stop_after`` ends the build after that many tables (for resumption
    drills). Returns TABLE_NAME, KEY_COLUMN, ROWS for the stored tables.
    """
    t = Tables(spark, tables_dir)
    done: dict[str, DataFrame] = {}
    report = []
    for i, stage in enumerate(STAGES):
        if stop_after is not None and i >= stop_after:
            break
        path = f"{build_dir.rstrip('/')}/{stage.name}"
        if path_exists(spark, path):
            stored = spark.read.parquet(path)
        else:
            stored = write_table(stage.build(t, done), path)
        done[stage.name] = stored
        report.append((stage.name, stage.key, stored.count()))
    return spark.createDataFrame(report, "TABLE_NAME string, KEY_COLUMN string, ROWS bigint")


def run_staged_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_feature_build(spark, tables_dir, output_dir(spark, "staged_feature_build"))


# --- CSV hand-off of a feature table -----------------------------------------------------


def feature_table_roundtrip(table: DataFrame, folder: str) -> DataFrame:
    """Store ``table`` as header CSV with its key and read it back with its schema."""
    write_feature_csv(table, folder)
    return read_feature_csv(table.sparkSession, folder, table.schema)


def run_feature_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = history.installment_features(Tables(spark, tables_dir).installments_payments)
    return feature_table_roundtrip(table, output_dir(spark, "feature_table_roundtrip"))
