"""Removal of long byte strings that already occurred earlier in the corpus.

Every string of ``length`` bytes is looked up among all earlier ones, whatever the
documents' boundaries to lines or words. Equal strings have the same smallest hash among
their short substrings, so each text is cut into runs of strings by that hash, and runs
meet in the bucket of their hash. There, suffixes are put in order by induced
sorting (``suffix_sort``), which brings equal strings together.

A first pass over the hashes alone shows which ones occur once; their runs hold no
repeat and are not sent. Of equal runs, only the earliest is sent and sorted: all others
repeat it as a whole. It is sorted with the different runs around its hash, if there are any.

A passage that many documents share gives its hashes too many runs for one bucket, and at
its edges each run also holds bytes of its own document. Such runs are taken apart into
single strings, which meet by a checksum of all their bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm.suffix_sort import repeat_groups
from rollwise.session import cut_lineage, output_dir

#: Bytes of the substrings that are hashed.
GRAM = 32
#: The first pass counts hashes by 40 of their bits, in RANGES parts, and marks the repeated ones in SLOTS flags for
#: each part. Hashes that share a slot by chance only send a run more.
RANGES, SLOTS = 256, 1 << 20
#: Bytes of text handled at once, bytes of runs that are sent together, and those that one bucket is to hold.
CHUNK, TOGETHER, BUCKET = 1 << 20, 16 << 20, 8 << 20
#: Runs from which on a hash counts as common, single strings that a task holds back, and strings for one bucket.
COMMON, HELD, STRINGS = 2048, 100_000, 100_000
#: Memory for the queues of one sort.
QUEUES = 256 << 20
RUNS = "bucket long, places binary, data binary"
SPANS = "doc_id long, start long, end long"


def runs(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts that begin at ``starts`` (the last entry is the end) into runs of strings around one smallest hash.

    Returns each run's text number, first string, number of strings and hash.
    """
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none, none.astype(np.uint64)
    words = np.lib.stride_tricks.as_strided(text[:8].view(np.uint64), (len(text) - 7,), (1,))
    n = len(text) - GRAM + 1
    least = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for i, factor in ((8, 0xBF58476D1CE4E5B9), (16, 0x94D049BB133111EB), (GRAM - 8, 0xD6E8FEB86659FD93)):
        least += words[i : i + n] * np.uint64(factor)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(29)
    grams, width, span = least, length - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    whole = np.maximum(np.diff(starts) - length + 1, 0)
    valid = np.zeros(len(least) + 1, np.int8)
    has = whole > 0
    valid[starts[:-1][has]] += 1
    np.subtract.at(valid, starts[:-1][has] + whole[has], 1)
    inside = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    first = inside.copy()
    # A string that begins with its smallest substring is the last around that occurrence; the same hash may follow.
    first[1:] &= (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1]) | ~inside[:-1]
    first[starts[:-1][has]] = True
    first = np.flatnonzero(first)
    owner = np.searchsorted(starts, first, side="right") - 1
    end = np.minimum(np.append(first[1:], len(least)), starts[owner] + whole[owner])
    return owner, first, end - first, least[first]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Ids, joined texts and their starts, in pieces of about CHUNK bytes, ids ascending in each."""
    held: list[tuple[int, bytes]] = []
    size = 0
    for batch in [*batches_of(batches), None]:
        for row in batch or []:
            held.append(row)
            size += len(row[1])
            if size >= CHUNK:
                yield joined(held)
                held, size = [], 0
        if batch is None and held:
            yield joined(held)


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple[int, bytes]]]:
    for batch in batches:
        yield zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def joined(rows: list[tuple[int, bytes]]) -> tuple[np.ndarray, bytes, np.ndarray]:
    rows.sort(key=lambda r: r[0])
    return np.array([r[0] for r in rows], np.int64), b"".join(r[1] for r in rows), np.cumsum([0, *(len(r[1]) for r in rows)])


def stretches(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of strings that follow each other: each stretch's document, first string and number of strings."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], (starts + sizes)[order]
    first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])])[: len(docs)])
    return docs[first], starts[first], np.maximum.reduceat(ends, first) - starts[first] if len(first) else first


def earliest_equal(runs: list[bytes]) -> np.ndarray:
    """For each run, the number of the first one that equals it."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(run, i) for i, run in enumerate(runs)), np.int64, len(runs))


class EarliestStrings:
    """The earliest place of each string that a task has met; all later places are repeats."""

    def __init__(self) -> None:
        self.places: dict[bytes, tuple[int, int]] = {}
        self.met_again: set[bytes] = set()
        self.repeats: list[tuple[int, int]] = []

    def add(self, run: bytes, doc: int, start: int, length: int) -> None:
        places = self.places
        for i in range(len(run) - length + 1):
            string, place = run[i : i + length], (doc, start + i)
            known = places.setdefault(string, place)
            if known is not place:
                self.met_again.add(string)
                if known != place:
                    self.repeats.append(max(known, place))
                    places[string] = min(known, place)

    def take_repeats(self) -> np.ndarray:
        found, self.repeats = np.array(self.repeats, np.int64).reshape(-1, 2), []
        return found

    def take(self, everything: bool) -> dict[bytes, tuple[int, int]]:
        """Hand out the strings; those met again stay, unless they fill half of the room."""
        stay = {} if everything or len(self.met_again) > HELD // 2 else {s: self.places.pop(s) for s in self.met_again}
        out, self.places = self.places, stay
        if not stay:
            self.met_again = set()
        return out


def hash_keys(least: np.ndarray) -> np.ndarray:
    """The 40 bits by which hashes are counted."""
    return (least % np.uint64(RANGES << 32)).astype(np.int64)


def repeated_hashes(texts: DataFrame, length: int) -> tuple[bytes, int, np.ndarray, int]:
    """Flags of the slots of hashes that several runs share, the number of these runs, the common hashes' keys and their runs.

    The flags take RANGES * SLOTS / 8 bytes (32 MB) for a corpus of any size, and only
    repeated hashes fill them. Runs of common hashes (COMMON runs and more) are counted apart.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts in chunks(batches):
            key = np.sort(hash_keys(runs(np.frombuffer(data, np.uint8), starts, length)[3]))
            cuts, low = np.searchsorted(key, np.arange(RANGES + 1) << 32), key.astype(np.uint32)
            yield pa.RecordBatch.from_pydict({"range": pa.array(range(RANGES), pa.int32()), "keys": pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        new: dict[int, list[np.ndarray]] = {}
        size: dict[int, int] = {}

        def add_up(r: int) -> None:
            known, many = counts.get(r, (np.zeros(0, np.uint32), np.zeros(0, np.int64)))
            found, times = np.unique(np.concatenate(new.pop(r)), return_counts=True)
            both, at = np.unique(np.concatenate([known, found]), return_inverse=True)
            counts[r], size[r] = (both, np.bincount(at, np.concatenate([many, times]), len(both)).astype(np.int64)), 0

        for batch in batches:
            for r, data in zip(*(c.to_pylist() for c in batch.columns)):
                new.setdefault(r, []).append(np.frombuffer(data, np.uint32))
                size[r] = size.get(r, 0) + len(new[r][-1])
                if size[r] > max(1 << 20, 2 * len(counts.get(r, [()])[0])):
                    add_up(r)
        for r in size:
            if r in new:
                add_up(r)
            key, n = counts.pop(r)
            flags = np.zeros(SLOTS, bool)
            flags[key[n > 1] // np.uint32((1 << 32) // SLOTS)] = True
            common = n >= COMMON
            yield pa.RecordBatch.from_pylist([{
                "range": r, "flags": np.packbits(flags, bitorder="little").tobytes(), "n": int(n[(n > 1) & ~common].sum()),
                "common": (key[common].astype(np.int64) + (r << 32)).tobytes(), "n_common": int(n[common].sum()),
            }], schema=pa.schema([("range", pa.int32()), ("flags", pa.binary()), ("n", pa.int64()), ("common", pa.binary()), ("n_common", pa.int64())]))

    found = texts.mapInArrow(keys, "range int, keys binary").repartition("range").mapInArrow(count, "range int, flags binary, n long, common binary, n_common long").collect()
    flags = bytearray(RANGES * SLOTS // 8)
    for r, part, *_ in found:
        flags[r * SLOTS // 8 : (r + 1) * SLOTS // 8] = part
    common = np.sort(np.frombuffer(b"".join(x.common for x in found), np.int64))
    return bytes(flags), sum(x.n for x in found), common, sum(x.n_common for x in found)


def repeated_spans(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches (doc_id, start, end) of bytes covered by a string of ``length`` bytes that starts earlier too.

    Earlier means in a document with a smaller id, or further left in the same one. Stretches
    may overlap. Null texts are empty; rows without an id take no part; rows that repeat an id
    count as one document, so exact repeats of a row do not remove each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    flags, suspects, common, in_common = repeated_hashes(texts, length)
    buckets = max(1, -(-suspects * (length + GRAM) // BUCKET))
    # A run has (length - GRAM) / 2 strings on average. Their buckets come after those of the runs.
    string_buckets = max(1, -(-in_common * (length - GRAM + 2) // 2 // STRINGS))
    shared, folder = spark.sparkContext.broadcast((flags, common)), output_dir(spark, "suffix_queues")
    schema = pa.schema([("bucket", pa.int64()), ("places", pa.binary()), ("data", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, common, pack = np.frombuffer(shared.value[0], np.uint8), shared.value[1], zstandard.ZstdCompressor(level=1).compress
        strings = EarliestStrings()

        def packed(bucket: int, places: list[np.ndarray], data: bytes) -> dict:
            return {"bucket": bucket, "places": pack(np.stack(places).astype(np.int64).tobytes()), "data": data and pack(data)}

        def single(everything: bool) -> pa.RecordBatch:
            by_bucket: dict[int, list[bytes]] = {}
            places = strings.take(everything)
            for string in places:
                by_bucket.setdefault(buckets + zlib.crc32(string) % string_buckets, []).append(string)
            at = {bucket: np.array([places[x] for x in some], np.int64).T for bucket, some in by_bucket.items()}
            return pa.RecordBatch.from_pylist([packed(bucket, [*at[bucket], np.ones(len(some)), np.zeros(len(some))], b"".join(some)) for bucket, some in by_bucket.items()], schema=schema)

        def send(held: list[tuple[np.ndarray, ...]], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
            docs, starts, sizes, least = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((starts, docs))
            docs, starts, sizes, least, pieces = docs[order], starts[order], sizes[order], least[order], [pieces[i] for i in order.tolist()]
            head = earliest_equal(pieces)
            first = head == np.arange(len(head))
            again = ~first & ((docs != docs[head]) | (starts != starts[head]))
            repeats = [np.stack([docs[again], starts[again], sizes[again]])]
            key = hash_keys(least)
            apart = first & (np.searchsorted(common, key, side="right") > np.searchsorted(common, key))
            for i in np.flatnonzero(apart).tolist():
                strings.add(pieces[i], int(docs[i]), int(starts[i]), length)
                if len(strings.places) >= HELD:
                    yield single(False)
            found = strings.take_repeats().T
            repeats.append(np.stack([*found, np.ones(found.shape[1], np.int64)]))
            # Buckets below 0 hold runs known to repeat an earlier one, with no need of their bytes.
            known = stretches(*np.concatenate(repeats, 1))
            rows = [packed(-1 - int(known[0][0]) % buckets, [*known, np.zeros(len(known[0]))], b"")] if len(known[0]) else []
            bucket = (least // np.uint64(1 << 28) % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(first & ~apart)
            order = order[np.lexsort((key[order], bucket[order]))]  # runs around one hash are alike and pack well together
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                at = order[a:b]
                rows.append(packed(int(bucket[at[0]]), [docs[at], starts[at], sizes[at], key[at] % (1 << 32)], b"".join([pieces[i] for i in at.tolist()])))
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

        held, pieces, size = [], [], 0
        for ids, data, begins in chunks(batches):
            owner, first, n, least = runs(np.frombuffer(data, np.uint8), begins, length)
            slot = hash_keys(least) // ((1 << 32) // SLOTS)
            sent = np.flatnonzero(marked[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            owner, first, n = owner[sent], first[sent], n[sent]
            held.append((ids[owner], first - begins[owner], n, least[sent]))
            pieces += [data[a:b] for a, b in zip(first.tolist(), (first + n + length - 1).tolist())]
            size += int((n + length - 1).sum())
            if size >= TOGETHER:
                yield from send(held, pieces)
                held, pieces, size = [], [], 0
        if pieces:
            yield from send(held, pieces)
        yield single(True)

    def find(bucket: pa.Table) -> pa.Table:
        def spans(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Table:
            return pa.Table.from_arrays([pa.array(docs), pa.array(starts), pa.array(starts + sizes + length - 1)], names=["doc_id", "start", "end"])

        unpack = zstandard.ZstdDecompressor().decompress
        ids, offsets, sizes, key = np.concatenate([np.frombuffer(unpack(x), np.int64).reshape(4, -1) for x in bucket["places"].to_pylist()], 1)
        if bucket["bucket"][0].as_py() < 0:
            return spans(ids, offsets, sizes)
        data = b"".join(unpack(x) for x in bucket["data"].to_pylist())
        if bucket["bucket"][0].as_py() >= buckets:
            strings = EarliestStrings()
            for i, (doc, start) in enumerate(zip(ids.tolist(), offsets.tolist())):
                strings.add(data[i * length : (i + 1) * length], doc, start, length)
            return spans(*stretches(*strings.take_repeats().T))
        ends = np.cumsum(sizes + length - 1)
        order = np.lexsort((offsets, ids))
        pieces = [data[a:b] for a, b in zip((ends - sizes - length + 1)[order].tolist(), ends[order].tolist())]
        ids, offsets, sizes, key = ids[order], offsets[order], sizes[order], key[order]
        head = earliest_equal(pieces)
        first = head == np.arange(len(head))
        again = ~first & ((ids != ids[head]) | (offsets != offsets[head]))
        copies = spans(ids[again], offsets[again], sizes[again])
        _, group, many = np.unique(key[first], return_inverse=True, return_counts=True)
        differ = np.flatnonzero(first)[many[group] > 1]
        if not len(differ):
            return copies
        data = np.frombuffer(b"".join([pieces[i] for i in differ.tolist()]), np.uint8)
        ids, offsets, sizes = ids[differ], offsets[differ], sizes[differ]
        begins = np.cumsum(sizes + length - 1) - sizes - length + 1
        wanted = np.zeros(len(data) + 1, np.int8)
        wanted[begins] += 1
        wanted[begins + sizes] -= 1
        wanted = np.cumsum(wanted[:-1], dtype=np.int8).astype(bool)
        later = np.zeros(len(data), bool)
        for at, group in repeat_groups(data, wanted, length, folder, QUEUES):
            if len(at):
                _, group = np.unique(group, return_inverse=True)
                earliest = np.full(group.max() + 1, len(data))
                np.minimum.at(earliest, group, at)  # runs lie in the order of the corpus
                run, head = (np.searchsorted(begins, x, side="right") - 1 for x in (at, earliest[group]))
                same = (ids[run] == ids[head]) & (offsets[run] + at - begins[run] == offsets[head] + earliest[group] - begins[head])
                later[at[~same]] = True
        edge = np.diff(later.astype(np.int8), prepend=0, append=0)
        low, high = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
        run = np.searchsorted(begins, low, side="right") - 1
        shift = offsets[run] - begins[run]
        return pa.concat_tables([copies, spans(ids[run], low + shift, high - low)])

    return texts.mapInArrow(deal, RUNS).groupBy("bucket").applyInArrow(find, SPANS)


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", kept: str = "kept", as_text: bool = False) -> DataFrame:
    """Add ``kept``: a struct of what remains of ``text``, the number of bytes removed and of removed stretches.

    What remains comes as bytes or, with ``as_text``, as a string without the characters that lost a byte.
    """
    kind, arrow = ("string", pa.string()) if as_text else ("binary", pa.binary())
    spans = cut_lineage(repeated_spans(docs, length, key, text)).groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list("start").alias("__starts"), F.collect_list("end").alias("__ends"))

    @F.arrow_udf(f"rest {kind}, n_removed long, n_spans long")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for data, low, high in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
            data, parts, at, spans = data or b"", [], 0, 0
            for a, b in sorted(zip(low or [], high or [])):
                a, b = min(a, len(data)), min(b, len(data))
                if a > at or not spans and b > a:
                    parts.append(data[at:a])
                    spans += 1
                at = max(at, b)
            parts.append(data[at:])
            left = b"".join(parts)
            out.append({"rest": left.decode("utf-8", "ignore") if as_text else left, "n_removed": len(data) - len(left), "n_spans": spans})
        return pa.array(out, pa.struct([("rest", arrow), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return docs.join(spans, F.col(key) == F.col("__doc"), "left").withColumn(kept, cut(F.col(text).cast("binary"), "__starts", "__ends")).drop("__doc", "__starts", "__ends")


def run_suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from all documents every byte of a 100-byte string that occurs earlier."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "kept.n_removed", "kept.n_spans", F.sha2("kept.rest", 256).alias("kept_sha256"),
    )
