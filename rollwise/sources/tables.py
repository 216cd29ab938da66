"""Read the credit tables stored as one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS_APPLICATION = "previous_application"
POS_CASH_BALANCE = "pos_cash_balance"
INSTALLMENTS_PAYMENTS = "installments_payments"
CREDIT_CARD_BALANCE = "credit_card_balance"

INPUT_TABLES = (
    APPLICATION_TRAIN,
    APPLICATION_TEST,
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATION,
    POS_CASH_BALANCE,
    INSTALLMENTS_PAYMENTS,
    CREDIT_CARD_BALANCE,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).bureau``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
