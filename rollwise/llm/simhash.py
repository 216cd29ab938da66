"""SimHash near-duplicate detection.

Every text gets a 64-bit fingerprint of its word shingles. Texts whose
fingerprints differ in at most ``radius`` bits are linked, and linked texts form
groups. Fingerprints that can be that close agree on some combination of bit
blocks, so only those that do are compared, in bit-sliced form: 64 fingerprints
at a time lie in 64 vertical bit planes, a query updates their 64 distances at
once with carry-save counters, and a block is abandoned as soon as all of its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm.components import connected_components
from rollwise.session import cut_lineage

SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Compared fingerprints that one group may hold; larger groups are dealt out as pairs of parts.
GROUP = 1 << 15
#: Query and block pairs compared at a time.
AT_ONCE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text as an unsigned number: bits set in over half of its shingles' hashes."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        values = np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048).reshape(8, 256)
        ones += (values @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a 64-bit integer; a null or blank text has fingerprint 0."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([simhash(t, shingle) for t in batch.to_pylist()], np.uint64).view(np.int64))

    return docs.withColumn(out, of(F.col(text).cast("binary")))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane b, word w holds bit b of the values 64 w to 64 w + 63; missing values are left 0."""
    padded = np.zeros((len(values) + 63) // 64 * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little"))
    return np.ascontiguousarray(packed.view(np.uint64)[:, :, 0])


def within(planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare query i with the 64 values of block i; return (i, lanes within the radius) where there are any."""
    width = radius.bit_length()
    left, count = np.arange(len(queries)), np.zeros((width, len(queries)), np.uint64)
    over = np.zeros(len(queries), np.uint64)
    for b in range(64):
        carry = planes[b][blocks] ^ (np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))
        for k in range(width):
            count[k], carry = count[k] ^ carry, count[k] & carry
        over |= carry
        if b % 8 == 7:
            above, same = np.zeros_like(over), np.full_like(over, ALL)
            for k in reversed(range(width)):
                if radius >> k & 1:
                    same &= count[k]
                else:
                    above |= same & count[k]
                    same &= ~count[k]
            over |= above
            if (keep := over != ALL).mean() < 0.7 or b == 63:
                left, queries, blocks, over, count = left[keep], queries[keep], blocks[keep], over[keep], count[:, keep]
    return left, ~over


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest label, and follow labels to their end."""
    while True:
        la, lb = labels[a], labels[b]
        if not (apart := la != lb).any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while ((further := labels[labels]) != labels).any():
            labels[:] = further


def linked(group: np.ndarray, value: np.ndarray, radius: int) -> np.ndarray:
    """For values sorted by group: a label per value, equal for those that chains of links within groups join."""
    labels, n = np.arange(len(value)), len(value)
    if not n:
        return labels
    planes = bit_planes(value)
    first = np.searchsorted(group, group) // 64
    blocks = np.arange(n) // 64 - first + 1  # a value is compared with those before it and in its own block
    ends = np.cumsum(blocks)
    for start in range(0, int(ends[-1]), AT_ONCE):
        pair = np.arange(start, min(start + AT_ONCE, int(ends[-1])))
        query = np.searchsorted(ends, pair, side="right")
        block = first[query] + pair - (ends[query] - blocks[query])
        at, lanes = within(planes, value[query], block, radius)
        bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(bits)
        other = block[at[row]] * 64 + lane
        real = other < n
        join_labels(labels, query[at[row]][real], other[real])
    return labels


def block_masks(radius: int, n_values: int) -> list[int]:
    """Masks of bit blocks such that values within the radius agree under one of them at least.

    The 64 bits are cut into m blocks; radius differing bits leave m - radius of
    them untouched. m grows with the number of values, so that few others agree by chance.
    """
    m = radius + 1
    while 64 * (m - radius) // m < 40 and n_values >> (64 * (m - radius) // m) > 4096:
        m += 1
    cuts = [64 * i // m for i in range(m + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(c) for c in combinations(blocks, m - radius)]


def fingerprint_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that join all ids whose ``fingerprint`` is within the radius, directly or by a chain.

    ``values`` holds (id, fingerprint) with distinct fingerprints. A task returns
    at most one link for each value it holds, however many are close.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius, values.count())]
    dealt = values.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
    dealt = dealt.withColumn("bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))).drop("mask")
    large = dealt.groupBy("bucket").count().filter(F.col("count") > GROUP).select("bucket", F.ceil(F.col("count") / (GROUP // 2)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least(part, j), F.greatest(part, j)))
    dealt = dealt.join(large, "bucket", "left").withColumn("cell", F.explode(F.coalesce(cells, F.array(F.struct(F.lit(0), F.lit(0))))))
    dealt = dealt.select("id", "fingerprint", F.xxhash64("bucket", "cell").alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            table = pa.Table.from_batches(rows)
            ids, value, group = (table[c].to_numpy() for c in ("id", "fingerprint", "group"))
            order = np.argsort(group, kind="stable")
            ids, value, group = ids[order], value[order].view(np.uint64), group[order]
            label = linked(group, value, radius)
            joined = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[label[joined]])], names=["u", "v"])

    return dealt.repartition("group").mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id reachable over links of at most ``radius``
    differing bits, its own included. Texts without words share fingerprint 0 and
    are linked like others. Rows without an id keep a fingerprint and have a null
    component unless their fingerprint joins them to a document with one.
    """
    # Stored once: hashing the texts is the dear part, and the result is 16 bytes a document.
    prints = cut_lineage(fingerprints(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), shingle).drop("text"))
    values = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).filter("id is not null"))
    components = connected_components(fingerprint_links(values, radius))
    of_value = values.join(components, values.id == components.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_value, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def run_simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
