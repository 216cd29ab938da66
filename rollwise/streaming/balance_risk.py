"""Recency-weighted loan risk scores kept current as monthly rows arrive.

Scores depend on two table-wide maxima, so any new month may change every
score. The stream therefore keeps, for each loan, its distinct delivered
(month, status) pairs and the summary that follows from them (see
:func:`rollwise.plans.bureau.loan_score_summary`). A micro-batch reads and
replaces only the buckets that its own loans lie in, and applying it twice
changes nothing. Current scores are derived from the summaries, one row per
loan; loans with conflicting statuses for a month are set aside in a quarantine
view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.plans.bureau import LOAN, MONTH, STATUS, loan_months, loan_score_summary, scores_from_summaries
from rollwise.session import cut_lineage
from rollwise.sources.schemas import schema_of
from rollwise.sources.store import read_keys, read_store, upsert


MONTHS = "MONTHS"


class LoanRiskStore:
    """One row per loan: its months, at most one entry for each month and status, and their summary."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_buckets = n_buckets
        self.loans = f"{self.root}/loans"

    def apply(self, batch: DataFrame) -> None:
        rows = batch.filter(F.col(LOAN).isNotNull()).select(LOAN, MONTH, STATUS).distinct()
        new = cut_lineage(rows.groupBy(LOAN).agg(F.collect_list(F.struct(MONTH, STATUS)).alias(MONTHS)))
        old = read_keys(self.spark, self.loans, new, LOAN)
        if old is not None:
            both = new.join(old.select(LOAN, F.col(MONTHS).alias("_old")), LOAN, "left")
            new = both.select(LOAN, F.array_union(MONTHS, F.coalesce("_old", F.array())).alias(MONTHS))
        summary = loan_score_summary(loan_months(new.select(LOAN, F.inline(MONTHS))))
        upsert(self.spark, self.loans, summary.join(new, LOAN), LOAN, self.n_buckets)

    def scores(self) -> DataFrame:
        return scores_from_summaries(read_store(self.spark, self.loans))

    def quarantine(self) -> DataFrame:
        return read_store(self.spark, self.loans).filter(F.col("CONFLICT")).select(LOAN)


def start_balance_risk_stream(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    store = LoanRiskStore(spark, root)
    stream = (
        spark.readStream.schema(schema_of("bureau_balance"))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
