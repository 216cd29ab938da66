"""Month and days-past-due statistics of cash and consumer loan balances,
maintained by a streaming aggregation.

The statistics (max, mean as sum and count, row counts) are kept in Spark's
state store, checkpointed with the stream; each micro-batch emits the
applicants whose statistics changed and upserts them into the feature store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.sources.schemas import schema_of
from rollwise.sources.store import read_store, upsert

KEY = "SK_ID_CURR"


def pos_cash_statistics(rows: DataFrame) -> DataFrame:
    """The per-applicant statistics; valid on a batch table or a stream."""
    return rows.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max("MONTHS_BALANCE").alias("POS_MONTHS_BALANCE_MAX"),
        F.avg("MONTHS_BALANCE").alias("POS_MONTHS_BALANCE_MEAN"),
        F.count(F.lit(1)).alias("POS_MONTHS_BALANCE_SIZE"),
        F.max("SK_DPD").alias("POS_SK_DPD_MAX"),
        F.avg("SK_DPD").alias("POS_SK_DPD_MEAN"),
        F.max("SK_DPD_DEF").alias("POS_SK_DPD_DEF_MAX"),
        F.avg("SK_DPD_DEF").alias("POS_SK_DPD_DEF_MEAN"),
        F.count(F.lit(1)).alias("POS_COUNT"),
    )


def start_pos_cash_stream(
    spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    stream = (
        spark.readStream.schema(schema_of("pos_cash_balance"))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return (
        pos_cash_statistics(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert(spark, store_dir, df, KEY))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_pos_cash_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_store(spark, store_dir)
