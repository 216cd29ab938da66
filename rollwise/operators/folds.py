"""Fold assignment, hold-outs and class weights for labelled rows.

Ranks inside a label class come from the bucketed ordered scan, so a class of
any size is spread over many tasks instead of one window partition.
Pseudo-random assignments hash the seed with the row key, which makes them
independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.operators.sequence import add_slices, global_positions, ordered_scan


def block_of(position: Column, size: Column, k: int) -> Column:
    """1-based block of a 1-based ``position`` when ``size`` rows are cut into
    ``k`` consecutive blocks whose sizes differ by at most one, larger first."""
    r = position - 1
    q = F.floor(size / k)
    rem = size - q * k
    big = (q + 1) * rem
    return (
        F.when(r < big, F.floor(r / (q + 1)))
        .otherwise(rem + F.floor((r - big) / F.greatest(q, F.lit(1))))
        .cast("int")
        + 1
    )


def _attach_sizes(ranked: DataFrame, by: list[str]) -> DataFrame:
    """Add ``_size``, the group's row count (one row per group, broadcast)."""
    sizes = ranked.groupBy(*by).agg(F.max("_pos").alias("_size"))
    if not by:
        return ranked.crossJoin(F.broadcast(sizes))
    sizes = sizes.withColumnsRenamed({c: f"_s_{c}" for c in by})
    joined = ranked.join(F.broadcast(sizes), [ranked[c].eqNullSafe(F.col(f"_s_{c}")) for c in by])
    return joined.drop(*[f"_s_{c}" for c in by])


def ranked_blocks(df: DataFrame, by: list[str], order_col: str, k: int, out: str) -> DataFrame:
    """Cut each ``by`` group, ordered by the unique ``order_col``, into ``k`` blocks."""
    ranked = _attach_sizes(global_positions(df, by, order_col, "_pos"), by)
    return ranked.withColumn(out, block_of(F.col("_pos"), F.col("_size"), k)).drop("_pos", "_size")


def stratified_folds(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR", k: int = 5) -> DataFrame:
    """Unshuffled stratified k-fold: per label, rows in key order cut into k
    consecutive blocks (sizes differ by at most one, larger first); FOLD 1..k.

    The per-label size table has one row per label value, so broadcasting it
    is bounded.
    """
    return ranked_blocks(df, [label], key, k, "FOLD")


def seeded_hash(key: str, seed: int) -> Column:
    """A 64-bit pseudo-random value of (seed, key)."""
    return F.xxhash64(F.lit(seed), F.col(key))


def _hash_positions(d: DataFrame, by: list[str], key: str, seed: int, prefix: str) -> DataFrame:
    """``_pos``: 1-based position within ``by`` in (seeded hash, key) order."""
    d = add_slices(d.withColumn("_h", seeded_hash(key, seed)), "_h", "_bk")
    ranked = ordered_scan(d, by, [F.col("_h").asc(), F.col(key).asc()], F.col("_bk"), position="_pos", prefix=prefix)
    return ranked.drop("_h", "_bk")


def shuffled_folds(
    df: DataFrame, k: int = 5, seed: int = 1001, stratified: bool = False, label: str = "TARGET", key: str = "SK_ID_CURR"
) -> DataFrame:
    """Seeded shuffled k-fold, plain or stratified by label.

    Rows are ordered by a hash of (seed, key), ties by key, and cut into k
    blocks (per label when stratified), so fold sizes differ by at most one.
    """
    by = [label] if stratified else []
    ranked = _attach_sizes(_hash_positions(df, by, key, seed, "_sf"), by)
    out = ranked.withColumn("FOLD", block_of(F.col("_pos"), F.col("_size"), k)).drop("_pos", "_size")
    return out.withColumn("STRATIFIED", F.lit(1 if stratified else 0))


def stratified_holdout(
    df: DataFrame, fraction: float = 0.1, seed: int = 42, label: str = "TARGET", key: str = "SK_ID_CURR"
) -> DataFrame:
    """HOLDOUT 1 for the first ``round(fraction * n)`` rows of each label class
    in seeded hash order, else 0; the per-class count is the floor or ceiling
    of ``fraction * n``."""
    ranked = _attach_sizes(_hash_positions(df, [label], key, seed, "_ho"), [label])
    take = F.round(F.col("_size") * F.lit(fraction))
    return ranked.withColumn("HOLDOUT", (F.col("_pos") <= take).cast("int")).drop("_pos", "_size")


def class_weights(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """WEIGHT 1 for negatives and negatives/positives for positives (1 if a class is absent)."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("_neg"), F.count_if(F.col(label) == 1).alias("_pos")
    )
    w = F.when((F.col("_neg") > 0) & (F.col("_pos") > 0) & (F.col(label) == 1), F.col("_neg") / F.col("_pos")).otherwise(
        F.lit(1.0)
    )
    return df.crossJoin(F.broadcast(counts)).withColumn("WEIGHT", w.cast("double")).drop("_neg", "_pos")
