"""Tables of vectors, and pairing every block of queries with every block of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors without missing, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def vector_rows(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the usable rows, components as doubles."""
    return df.filter(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def in_blocks(df: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
    """Deal rows by hashed id into as many blocks as hold about ``rows`` each; returns the number too."""
    blocks = max(1, -(-df.count() // rows))
    return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks


def each_of(name: str, blocks: int) -> Column:
    """One row for each block number."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)


def matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """A row per vector; shorter vectors count as ending in zeros."""
    column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths(), np.int64)
    out = np.zeros((len(lengths), max(width or 0, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out
