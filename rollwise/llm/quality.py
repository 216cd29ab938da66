"""Document quality by attention over passages.

A document is a bag of passages with one label. Every passage is encoded from its
byte pairs, a gated attention decides how much each passage counts, and the
weighted sum of the passages is scored. Encoder, attention and score are trained
together from document labels.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm.labelled import fit_once, key_remainder, labelled_sample

#: Bytes of a passage, hashed byte pairs, and sizes of its encoding and of the attention.
PASSAGE, PAIRS, ENCODED, GATES = 512, 512, 24, 16
#: Labelled documents that training uses at most, its steps, documents a step, and first rate.
SAMPLE, STEPS, STEP, RATE = 12_000, 3_000, 32, 0.006
#: Passages scored at a time.
AT_ONCE = 8192


def passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row per passage (root shares of its hashed byte pairs), and each text's first row.

    An empty text has one empty passage.
    """
    texts = [t or b"" for t in texts]
    counts = np.array([max(1, -(-len(t) // PASSAGE)) for t in texts])
    first = np.cumsum([0, *counts])
    padded = np.frombuffer(b"".join(t.ljust(c * PASSAGE, b"\0") for t, c in zip(texts, counts.tolist())), np.uint8).reshape(-1, PASSAGE)
    left, right = padded[:, :-1].astype(np.int64), padded[:, 1:].astype(np.int64)
    pair = (left * 0x9E37 + right * 0x79B1 >> 3) % (PAIRS - 1) + 1
    pair[right == 0] = 0  # what lies beyond the end
    pair += np.arange(len(padded))[:, None] * PAIRS
    rows = np.bincount(pair.ravel(), minlength=len(padded) * PAIRS).reshape(-1, PAIRS).astype(np.float32)
    rows[:, 0] = 0
    return np.sqrt(rows / np.maximum(rows.sum(1, keepdims=True), 1)), first


def attend(weight: np.ndarray, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shares of the rows in their bags, by the exponentials of ``weight``; the weighted sums; and each bag's own weight."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    top = np.maximum.reduceat(weight, first[:-1])
    share = np.exp(weight - top[owner])
    total = np.add.reduceat(share, first[:-1])
    share /= total[owner]
    return share, np.add.reduceat(share[:, None] * rows, first[:-1]), top + np.log(total)


def probability(p: dict[str, np.ndarray], bag: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(bag @ p["score"] + p["score0"], -30, 30)))


def forward(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the documents whose passages begin at ``first`` (which ends with the row count)."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    h = np.tanh(x @ p["encode"] + p["encode0"])
    t, g = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-(h @ p["gate"])))
    weight, bag, total = attend((t * g) @ p["weigh"], h, first)
    return {"owner": owner, "h": h, "t": t, "g": g, "weight": weight, "bag": bag, "total": total, "score": probability(p, bag)}


def gradients(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy."""
    f = forward(p, x, first)
    owner, h, t, g, weight = (f[k] for k in ("owner", "h", "t", "g", "weight"))
    error = (f["score"] - y) / len(y)
    to_bag = error[:, None] * p["score"]
    to_weight = (to_bag[owner] * (h - f["bag"][owner])).sum(1) * weight
    to_t, to_g = to_weight[:, None] * p["weigh"] * g * (1 - t * t), to_weight[:, None] * p["weigh"] * t * g * (1 - g)
    to_h = (weight[:, None] * to_bag[owner] + to_t @ p["look"].T + to_g @ p["gate"].T) * (1 - h * h)
    return {
        "score": f["bag"].T @ error, "score0": error.sum(keepdims=True), "weigh": (t * g).T @ to_weight,
        "look": h.T @ to_t, "gate": h.T @ to_g, "encode": x.T @ to_h, "encode0": to_h.sum(0),
    }


def fit(texts: list[bytes], labels: list[int]) -> bytes:
    """Train with Adam and pack the parameters."""
    random = np.random.default_rng(0)
    shapes = {"encode": (PAIRS, ENCODED), "encode0": (ENCODED,), "look": (ENCODED, GATES), "gate": (ENCODED, GATES), "weigh": (GATES,), "score": (ENCODED,), "score0": (1,)}
    p = {k: (random.normal(0, 1 / np.sqrt(s[0]), s) if "0" not in k else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    p["encode"] *= 4
    if not labels:
        p["score"][:] = 0
    y, step = np.array(labels, np.float32), 0
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    while labels and step < STEPS:
        for group in np.array_split(random.permutation(len(y)), -(-len(y) // STEP)):
            step += 1
            rate = RATE * max(0.02, 1 - step / STEPS)
            for k, d in gradients(p, *passages([texts[i] for i in group]), y[group]).items():
                mean[k] += 0.1 * (d - mean[k])
                square[k] += 0.001 * (d * d - square[k])
                p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    np.savez(out := io.BytesIO(), **p)
    return out.getvalue()


def quality_scores(docs: DataFrame, model: bytes, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that the whole of ``text`` is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        p = dict(np.load(io.BytesIO(model)))
        for batch in batches:
            texts, room = [t or b"" for t in batch.to_pylist()], AT_ONCE * PASSAGE
            parts = [t[i : i + room] for t in texts for i in range(0, len(t) or 1, room)]
            first = np.cumsum([0, *(-(-(len(t) or 1) // room) for t in texts)])
            size = np.cumsum([1 + len(t) // PASSAGE for t in parts]) // AT_ONCE
            groups = np.split(np.arange(len(parts)), np.flatnonzero(np.diff(size)) + 1) if parts else []
            found = [itemgetter("total", "bag")(forward(p, *passages([parts[i] for i in group]))) for group in groups]
            bags = attend(*map(np.concatenate, zip(*found)), first)[1] if found else np.zeros((0, ENCODED))
            yield pa.array(probability(p, bags).astype(np.float64))

    return docs.withColumn(out, score(F.col(text).cast("binary")))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> bytes:
    """Fit on at most ``rows`` labelled documents, leaving out those whose id's CRC-32 is divisible by 5.

    Without any labelled document, every score is 0.5.
    """
    return fit_once(labelled_sample(docs, labels, "quality", rows, key_remainder("id", 5) != 0), fit)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a fifth of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
