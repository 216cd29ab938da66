"""Profiling jobs over the input tables and the application features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators.encode import string_columns
from rollwise.operators.profile import (
    approx_cardinality_profile,
    cardinality_profile,
    category_by_label,
    class_balance,
    missing_profile,
    numeric_columns,
    pairwise_correlation,
    prune_correlated,
)
from rollwise.sources.sinks import write_table
from rollwise.sources.tables import INPUT_TABLES, Tables
from rollwise.session import output_dir


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t.get(name) for name in INPUT_TABLES}


def run_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(_all_tables(spark, tables_dir))


def run_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cardinality_profile(_all_tables(spark, tables_dir))


def run_approx_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_cardinality_profile(_all_tables(spark, tables_dir))


def run_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = Tables(spark, tables_dir).application_train
    return class_balance(train).select(F.col("TARGET").cast("int").alias("TARGET"), "APPLICATIONS", "SHARE")


CLASS_BALANCE_SQL = """
SELECT TARGET, count(*) AS APPLICATIONS, count(*) / (SELECT count(*) FROM application_train) AS SHARE
FROM application_train GROUP BY TARGET
"""


def run_category_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = Tables(spark, tables_dir).application_train
    return category_by_label(train, string_columns(train))


def run_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of the numeric application columns, stored and returned."""
    t = Tables(spark, tables_dir)
    apps = t.application_train.unionByName(t.application_test, allowMissingColumns=True)
    columns = numeric_columns(t.application_test, exclude=["SK_ID_CURR"])
    table = pairwise_correlation(apps, columns)
    return write_table(table, output_dir(spark, "correlation_matrix"))


def run_prune_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived application columns made redundant by a perfectly correlated later one."""
    from rollwise.plans.application import DERIVED_COLUMNS, application_derived_columns

    t = Tables(spark, tables_dir)
    derived = application_derived_columns(t.application_train, t.application_test)
    corr = pairwise_correlation(derived, DERIVED_COLUMNS)
    return prune_correlated(corr, threshold=1.0, slack=1e-12, protected=["SK_ID_CURR", "TARGET"])


def _category_by_label_sql() -> str:
    from rollwise.sources.schemas import schema_of
    from pyspark.sql.types import StringType

    text = [f.name for f in schema_of("application_train").fields if isinstance(f.dataType, StringType)]
    parts = [
        f"SELECT '{c}' AS COLUMN_NAME, {c} AS VALUE, TARGET FROM application_train" for c in text
    ]
    return (
        "WITH l AS (" + "\nUNION ALL ".join(parts) + "),\n"
        "n AS (SELECT TARGET AS t, count(*) AS rows_with_label FROM application_train GROUP BY TARGET)\n"
        "SELECT COLUMN_NAME, VALUE, TARGET, count(*) AS APPLICATIONS,\n"
        "       count(*) / max(n.rows_with_label) AS SHARE_OF_LABEL\n"
        "FROM l JOIN n ON l.TARGET IS NOT DISTINCT FROM n.t GROUP BY COLUMN_NAME, VALUE, TARGET"
    )


CATEGORY_BY_LABEL_SQL = _category_by_label_sql()
