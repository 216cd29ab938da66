"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the words of a text, pairs of neighbours and pairs that skip a word, each
present or not. Training is FTRL-proximal: every coordinate has a learning rate of its
own, and the L1 term keeps all weights at zero that the labels do not call for, so the
model is a short list that every task can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm.labelled import fit_once, key_remainder, labelled_sample

#: Feature space, and the training's rate, smoothing, penalties and passes.
BUCKETS = 1 << 22
RATE, SMOOTH, L1, L2, PASSES = 1.0, 1.0, 8.0, 0.1, 8
#: Labelled documents that training uses at most.
SAMPLE = 16_000
#: Lower case; ASCII punctuation and control characters part words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: bytes) -> np.ndarray:
    """Hashed buckets of the words, neighbour pairs and skip pairs of a text, in order."""
    words = text.translate(LETTERS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    pairs = h[:-1] * np.uint64(3) + h[1:] * np.uint64(0xBF58476D1CE4E5B9)
    skips = h[:-2] * np.uint64(5) + h[2:] * np.uint64(0x94D049BB133111EB)
    return (np.concatenate([h, pairs, skips]) >> np.uint64(42)).astype(np.int32)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit(texts: list[bytes], labels: list[int]) -> bytes:
    """Train and pack the model: the bias, then (bucket, weight) of all weights but zero."""
    if not labels:
        return np.array([(-1, -30.0)], "i4,f4").tobytes()
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = [np.append(np.unique(features(t)), BUCKETS) for t in texts]  # the last coordinate is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        limit = np.where(at == BUCKETS, 0.0, L1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - limit, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = sigmoid(w.sum()) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / RATE * w
            n[at] += gradient**2
    used = np.flatnonzero(np.abs(z[:BUCKETS]) > L1)
    packed = np.zeros(len(used) + 1, "i4,f4")
    packed["f0"], packed["f1"] = [-1, *used], weights(np.append(BUCKETS, used))
    return packed.tobytes()


def toxicity_scores(docs: DataFrame, model: bytes, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that the whole of ``text`` is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed = np.frombuffer(model, "i4,f4")
        bias, weight = float(packed["f1"][0]), np.zeros(BUCKETS, np.float32)
        weight[packed["f0"][1:]] = packed["f1"][1:]
        for batch in batches:
            scores = []
            for value in batch.to_pylist():
                at = features(value or b"")
                at = np.unique(at[weight[at] != 0])
                scores.append(sigmoid(bias + float(weight[at].sum(dtype=np.float64))))
            yield pa.array(scores, pa.float64())

    return docs.withColumn(out, score(F.col(text).cast("binary")))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> bytes:
    """Fit on at most ``rows`` labelled documents, leaving out those whose id's CRC-32 is 2 modulo 4.

    Without any labelled document, every score is 0.
    """
    return fit_once(labelled_sample(docs, labels, "toxic", rows, key_remainder("id", 4) != 2), fit)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (key_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
