"""Instalment features kept current as payment rows arrive.

Each applicant's features are derived from a small mergeable state: per
statistic column the count, sum, minimum and maximum of its values, for the
variance columns the count, mean and squared-deviation sum of the finite
values plus a count of infinite ones (merged with Chan's pairwise formula),
the set of instalment versions and the row count. A batch of payments is
reduced to the same state per applicant (combined before the shuffle), merged
into the stored state of the applicants it touches and the features of those
applicants are upserted. The cost of a batch therefore follows the batch, not
the history, whatever share of rows one applicant holds.

Every state row records the last batch merged into it, so a batch applied
again after a stop (whole or in part) is not counted twice; batches are applied
in increasing id order, as a stream's micro-batches are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.functions.scalar import nan_to_null
from rollwise.plans.history import INSTALMENT_SPEC, installment_rows
from rollwise.session import cut_lineage
from rollwise.sources.schemas import schema_of
from rollwise.sources.store import batch_applied, mark_applied, read_keys, read_store, upsert

KEY = "SK_ID_CURR"
VERSION = "NUM_INSTALMENT_VERSION"
STAT_COLUMNS = [c for c in INSTALMENT_SPEC if c != VERSION]
VAR_COLUMNS = [c for c, stats in INSTALMENT_SPEC.items() if "var" in stats]


def _finite(c: str) -> Column:
    x = F.col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def batch_state(payments: DataFrame, batch_id: int) -> DataFrame:
    """The mergeable state of one batch, one row per applicant."""
    rows = installment_rows(payments).filter(F.col(KEY).isNotNull())
    aggs = [F.count(F.lit(1)).alias("ROWS"), F.collect_set(F.col(VERSION)).alias("VERSIONS")]
    for c in STAT_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.sum(c).alias(f"{c}__sum"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    for c in VAR_COLUMNS:
        fin = _finite(c)
        aggs += [
            F.count(fin).alias(f"{c}__fn"),
            F.avg(fin).alias(f"{c}__fmean"),
            (F.var_pop(fin) * F.count(fin)).alias(f"{c}__fm2"),
            F.count_if(F.col(c).isNotNull() & F.isnull(fin)).alias(f"{c}__inf"),
        ]
    return rows.groupBy(KEY).agg(*aggs).withColumn("LAST_BATCH", F.lit(batch_id).cast("long"))


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge batch state into stored state for the batch's applicants.

    Applicants whose stored state already includes this batch keep it.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    j = new.join(o, new[KEY] == o[f"o_{KEY}"], "left")
    done = F.col(f"o_LAST_BATCH") >= F.col("LAST_BATCH")

    def add(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"o_{c}"), F.lit(0))

    merged = {
        "ROWS": add("ROWS"),
        "VERSIONS": F.array_union(F.col("VERSIONS"), F.coalesce(F.col("o_VERSIONS"), F.array().cast("array<double>"))),
    }
    for c in STAT_COLUMNS:
        merged[f"{c}__n"] = add(f"{c}__n")
        merged[f"{c}__sum"] = F.when(
            F.col(f"{c}__sum").isNull(), F.col(f"o_{c}__sum")
        ).when(F.col(f"o_{c}__sum").isNull(), F.col(f"{c}__sum")).otherwise(F.col(f"{c}__sum") + F.col(f"o_{c}__sum"))
        merged[f"{c}__min"] = F.least(F.col(f"{c}__min"), F.col(f"o_{c}__min"))
        merged[f"{c}__max"] = F.greatest(F.col(f"{c}__max"), F.col(f"o_{c}__max"))
    for c in VAR_COLUMNS:
        na = F.coalesce(F.col(f"o_{c}__fn"), F.lit(0)).cast("double")
        nb = F.col(f"{c}__fn").cast("double")
        ma = F.coalesce(F.col(f"o_{c}__fmean"), F.lit(0.0))
        mb = F.coalesce(F.col(f"{c}__fmean"), F.lit(0.0))
        n = na + nb
        delta = mb - ma
        merged[f"{c}__fn"] = add(f"{c}__fn")
        merged[f"{c}__fmean"] = F.when(n > 0, ma + delta * nb / n)
        merged[f"{c}__fm2"] = F.when(
            n > 0,
            F.coalesce(F.col(f"o_{c}__fm2"), F.lit(0.0)) + F.coalesce(F.col(f"{c}__fm2"), F.lit(0.0))
            + delta * delta * na * nb / n,
        )
        merged[f"{c}__inf"] = add(f"{c}__inf")
    cols = [F.col(KEY)]
    for name, expr in merged.items():
        cols.append(F.when(done, F.col(f"o_{name}")).otherwise(expr).alias(name))
    cols.append(F.when(done, F.col("o_LAST_BATCH")).otherwise(F.col("LAST_BATCH")).alias("LAST_BATCH"))
    return j.select(*cols)


def features_from_state(state: DataFrame) -> DataFrame:
    """The per-applicant instalment features, as the batch job computes them."""
    cols = [F.col(KEY)]
    for c, stats in INSTALMENT_SPEC.items():
        for s in stats:
            name = f"INSTAL_{c}_{s.upper()}"
            if s == "nunique":
                cols.append(F.size(F.col("VERSIONS")).cast("long").alias(name))
            elif s == "min":
                cols.append(F.col(f"{c}__min").alias(name))
            elif s == "max":
                cols.append(F.col(f"{c}__max").alias(name))
            elif s == "sum":
                cols.append(F.coalesce(F.col(f"{c}__sum"), F.lit(0.0)).alias(name))
            elif s == "mean":
                cols.append(nan_to_null(F.col(f"{c}__sum") / F.col(f"{c}__n")).alias(name))
            elif s == "var":
                fn = F.col(f"{c}__fn")
                cols.append(
                    F.when((F.col(f"{c}__inf") == 0) & (fn >= 2), F.col(f"{c}__fm2") / (fn - 1)).alias(name)
                )
    cols.append(F.col("ROWS").alias("INSTAL_COUNT"))
    return state.select(*cols)


class InstalmentFeatureStore:
    """Mergeable per-applicant state and the features derived from it."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_buckets = n_buckets
        self.state = f"{self.root}/state"
        self.features = f"{self.root}/features"
        self.log = f"{self.root}/applied"

    def apply(self, batch: DataFrame, batch_id: int) -> bool:
        """Apply one batch; returns False when it had already been applied."""
        if batch_applied(self.spark, self.log, batch_id):
            return False
        new = batch_state(batch, batch_id)
        new = cut_lineage(new)
        old = read_keys(self.spark, self.state, new, KEY)
        merged = cut_lineage(merge_states(new.limit(0) if old is None else old, new))
        upsert(self.spark, self.state, merged, KEY, self.n_buckets)
        upsert(self.spark, self.features, features_from_state(merged), KEY, self.n_buckets)
        mark_applied(self.spark, self.log, batch_id)
        return True

    def table(self) -> DataFrame:
        return read_store(self.spark, self.features)


def start_installment_stream(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Run the feature maintenance over a folder of delivered payment files
    until everything available has been processed."""
    store = InstalmentFeatureStore(spark, root)
    stream = (
        spark.readStream.schema(schema_of("installments_payments"))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: store.apply(df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
