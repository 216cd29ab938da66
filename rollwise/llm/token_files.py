"""Token-id files with constant-time access by document key.

A file holds the token ids of a range of documents as one raw array. Its index is a
minimal perfect hash: a key is hashed into bit arrays of shrinking size until it has a
bit to itself, and the number of bits set before that one is the key's slot. The slot
stores a fingerprint, which turns away keys that are not in the file, and the
document's position, which leads to its offset in the array.
"""

from __future__ import annotations

import json
import os
import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.llm.bpe import forget
from rollwise.llm.spill import open_folder
from rollwise.session import output_dir

#: Bits per key left to place, on each level of the hash.
ROOM = 2
#: Distinct stretches of text whose ids a worker remembers before it forgets the later half.
REMEMBERED = 800_000
#: A control character that is a word and a token of its own.
MARK = "\x01"
MANIFEST = "file string, first_key long, n_docs long, n_ids long"


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys, a different one for each level (the SplitMix64 finaliser)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash over distinct keys with a fingerprint and a position for each."""

    def __init__(self, sizes: list[int], bits: np.ndarray, prints: np.ndarray, positions: np.ndarray):
        self.sizes, self.bits, self.prints, self.positions = sizes, bits, prints, positions
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, positions: np.ndarray) -> KeyIndex:
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-ROOM * len(left) // 8) * 8
            at = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        index = cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint8), np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32))
        slots = index.slots(keys)
        index.prints[slots], index.positions[slots] = mixed(keys, -2) >> np.uint64(32), positions
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for keys that find no bit. A key not in the index may get any slot."""
        found, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + start
            octet, bit = at >> 3, (at & 7).astype(np.uint8)
            hit = (self.bits[octet] >> bit & 1).astype(bool)
            lower = np.bitwise_count(self.bits[octet] & ((np.uint8(1) << bit) - np.uint8(1)))
            found[left[hit]] = (self.before[octet] + lower)[hit]
            left, start = left[~hit], start + size
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's position; -1 where the fingerprint shows that the key is not in the index."""
        slots = self.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == mixed(keys[known], -2) >> np.uint64(32)
        return np.where(known, self.positions[slots].astype(np.int64) if len(self.positions) else -1, -1)


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct stretch between spaces once.

    Only for models that drop spaces, and whose words never reach across one.
    """

    def __init__(self, source: str, dtype: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives this task one core
        self.model, self.dtype = Tokenizer.from_str(source), dtype
        self.model.no_truncation()
        self.model.no_padding()
        self.known: dict[str, bytes] = {}
        self.mark_ids = self.model.encode(MARK, add_special_tokens=False).ids

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches, hundreds at a time with a word between them that none of them holds."""
        plain = [s for s in stretches if MARK not in s] if len(self.mark_ids) == 1 else []
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        for group, found in zip(groups, self.model.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            ends, size = np.append(np.flatnonzero(ids == self.mark_ids[0]), len(ids)), ids.itemsize
            packed, cuts = ids.tobytes(), zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())
            self.known.update((s, packed[a * size : b * size]) for s, (a, b) in zip(group, cuts, strict=True))
        rest = [s for s in stretches if s not in self.known]
        self.known.update((s, np.array(e.ids, self.dtype).tobytes()) for s, e in zip(rest, self.model.encode_batch_fast(rest, add_special_tokens=False)))

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        for start in range(0, len(texts), 1000):
            group = [(t or "").split(" ") for t in texts[start : start + 1000]]
            forget(self.known, REMEMBERED)
            self.learn(list(set().union(*group).difference(self.known)))
            yield from (b"".join(map(self.known.__getitem__, stretches)) for stretches in group)


def worker_encoder(source: str, dtype: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task.

    It is kept among the worker's modules, since functions sent with a task bring new globals each time.
    """
    memory = sys.modules.setdefault("rollwise_worker_memory", types.ModuleType("rollwise_worker_memory"))
    if getattr(memory, "made_for", None) != (source, dtype):
        memory.encoder, memory.made_for = WordEncoder(source, dtype), (source, dtype)
    return memory.encoder


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every document, end it with ``end_id`` and write the ids to ``folder`` in key order.

    Returns the manifest, one row per file, which is stored beside the files and names
    only files of completed tasks; a repeated task writes a file of its own. Null texts
    are empty. Rows that share a key lie next to each other, and the key leads to the
    first. Rows without a key can't be looked up and are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    spec = json.loads(source)
    largest = max([end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens", []))])
    dtype = "<u2" if largest < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        encoder, end = worker_encoder(source, dtype), np.array([end_id], dtype).tobytes()
        fs, path = open_folder(folder)
        name, out, keys, sizes = f"{uuid.uuid4().hex}.tokens", None, [], []
        for batch in batches:
            if batch.num_rows:
                out = out or fs.open_output_stream(f"{path}/{name}")
                keys.append(batch.column(0).to_numpy())
                for ids in encoder.encode_all(batch.column(1).to_pylist()):
                    out.write(ids)
                    out.write(end)
                    sizes.append(len(ids) // len(end) + 1)
        if out:
            order = np.concatenate(keys)
            distinct, first = np.unique(order, return_index=True)
            index = KeyIndex.build(distinct, first)
            parts = {"keys": order, "offsets": np.cumsum([0, *sizes], dtype=np.int64), "bits": index.bits, "prints": index.prints, "positions": index.positions}
            head = json.dumps({"dtype": dtype, "levels": index.sizes, "parts": [[k, v.dtype.str, len(v)] for k, v in parts.items()]}).encode()
            for part in (*(np.ascontiguousarray(v).tobytes() for v in parts.values()), head, len(head).to_bytes(8, "little")):
                out.write(part)
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_key": int(order[0]), "n_docs": len(order), "n_ids": sum(sizes)}])

    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class TokenFile:
    """Reads one file: its index at once, documents by key or position when asked."""

    def __init__(self, fs: pafs.FileSystem, path: str):
        self.file = fs.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        head = json.loads(self.file.read_at(length, size - 8 - length))
        total = sum(np.dtype(d).itemsize * n for _, d, n in head["parts"])
        data, at, parts = self.file.read_at(total, size - 8 - length - total), 0, {}
        for name, dtype, n in head["parts"]:
            parts[name] = np.frombuffer(data, dtype, n, at)
            at += parts[name].nbytes
        self.dtype, self.keys, self.offsets = np.dtype(head["dtype"]), parts["keys"], parts["offsets"]
        self.index = KeyIndex(head["levels"], parts["bits"], parts["prints"], parts["positions"])

    def ids(self, position: int) -> np.ndarray:
        start, end = self.offsets[position : position + 2].tolist()
        return np.frombuffer(self.file.read_at((end - start) * self.dtype.itemsize, start * self.dtype.itemsize), self.dtype)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        position = int(self.index.find(np.array([key], np.int64))[0])
        return None if position < 0 else self.ids(position)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every document back through the index: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it, over all files; one manifest
    row per file is summed in order for that.
    """
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = manifest.withColumn("start", F.sum("n_ids").over(before) - F.col("n_ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(fs, f"{path}/{row['file']}")
                found = tokens.index.find(tokens.keys)
                found += np.arange(len(found)) - np.searchsorted(tokens.keys, tokens.keys)  # rows that repeat a key follow its first
                sums = [zlib.crc32(tokens.ids(i).astype("<u4").tobytes()) for i in found.tolist()]
                starts, ends = tokens.offsets[found], tokens.offsets[found + 1]
                yield pa.RecordBatch.from_arrays([pa.array(tokens.keys), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = max(1, manifest.count())
    return placed.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token-id files and read them back.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = output_dir(spark, "token_files")
    manifest = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), file, folder, end_id)
    return read_token_files(manifest, folder)
