"""Labelled documents for training, and fitting a small model in one task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: str | Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text, which splits documents into fixed parts."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, part: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of at most ``rows`` documents that have a label 0 or 1 and satisfy ``part``.

    ``part`` is a condition on the id, given as column ``id``. The sample is the first ids
    in hashed order, so it is the same on each run; being bounded, it is broadcast to find its texts.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1) & part)
    chosen = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows)
    found = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text")).join(F.broadcast(chosen), "id")
    return found.select("id", "text", "label")


def fit_once(sample: DataFrame, fit: Callable[[list[bytes], list[int]], bytes]) -> bytes:
    """Train on a bounded sample in one task and return the model as bytes."""

    def train(batches):
        rows = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        yield pa.RecordBatch.from_pylist([{"model": fit([r[1] for r in rows], [r[2] for r in rows])}])

    model = sample.repartition(1).mapInArrow(train, "model binary").first()
    return bytes(model[0]) if model else fit([], [])  # Spark runs no task for a table known to be empty
