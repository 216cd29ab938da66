"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words, every word is merged by the rank-array method and
the token ids of the words are strung together. A short word keeps its parts
and the rank of every adjacent pair in two contiguous arrays: scan for the
lowest rank, delete that boundary, refresh the two neighbouring ranks, repeat.
Long unbroken runs, where rescanning would be quadratic, use a heap instead.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The byte-level pre-tokeniser's word pattern.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of up to this many bytes are merged by rescanning their ranks.
SHORT_WORD = 96
#: Distinct words whose ids a task remembers before it forgets the later half, and their most characters.
REMEMBERED, LONGEST = 200_000, 64
#: Texts that a task encodes or decodes together.
AT_ONCE = 1000
NO_RANK = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves; the rest take the letters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of every token by id, from a model's parsed JSON; unused ids have none."""
    letters, ids = byte_letters(), spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    for token, i in added.items():
        tokens[i] = token.encode()
    return tokens


class Vocabulary:
    """Merges and special tokens of a byte-level BPE model, read from the text of its JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.byte_id = [0] * 256
        for letter, byte in letters.items():
            self.byte_id[byte] = ids[letter]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
        order = sorted(self.rank)
        self.pairs = np.array([a << 32 | b for a, b in order] or [-1], np.int64)
        self.pair_rank = np.array([self.rank[p] for p in order] or [NO_RANK], np.int64)
        self.merged_id = np.array(self.merged, np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The packed ids of each word."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            by_length.setdefault(len(data), []).append((word, data))
        out: dict[str, bytes] = {}
        for length, group in by_length.items():
            if length > SHORT_WORD:
                out.update((w, array("i", self._merge_long([self.byte_id[b] for b in data])).tobytes()) for w, data in group)
            else:
                self._merge_short([w for w, _ in group], b"".join(d for _, d in group), length, out)
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_rank[at], NO_RANK)

    def _merge_short(self, words: list[str], data: bytes, length: int, out: dict[str, bytes]) -> None:
        """Merge words of one length side by side: a row of parts and a row of ranks for each word.

        Each step finds every row's lowest rank, deletes that boundary and refreshes
        the ranks on either side; rows without a rank left are complete.
        """
        parts = np.array(self.byte_id, np.int32)[np.frombuffer(data, np.uint8).reshape(-1, length)]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        names = np.array(words, object)
        while len(names):
            n, width = parts.shape
            if width > 1:
                at = ranks.argmin(1)
                lowest = ranks[np.arange(n), at]
                done = lowest == NO_RANK
            else:
                done = np.ones(n, bool)
            if done.any():
                packed, size = parts[done].tobytes(), 4 * width
                out.update((w, packed[i * size : (i + 1) * size]) for i, w in enumerate(names[done]))
                if done.all():
                    return
                parts, ranks, names, at, lowest = (x[~done] for x in (parts, ranks, names, at, lowest))
            rows = np.arange(len(names))
            parts[rows, at] = self.merged_id[lowest]
            kept = np.ones(parts.shape, bool)
            kept[rows, at + 1] = False
            parts = parts[kept].reshape(len(rows), -1)
            kept = np.ones(ranks.shape, bool)
            kept[rows, at] = False
            ranks = ranks[kept].reshape(len(rows), -1)
            for side in (at - 1, at):
                r = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                c = side[r]
                ranks[r, c] = self._ranks(parts[r, c], parts[r, c + 1])

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Same merges in the same order, with a heap of (rank, position) over linked parts."""
        n, rank = len(parts), self.rank.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] < 0 or j >= n or rank((parts[i], parts[j])) != r:
                continue
            parts[i], parts[j] = self.merged[r], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (new := rank((parts[left], parts[right]))) is not None:
                    heapq.heappush(queue, (new, left))
        return [p for p in parts if p >= 0]


def forget(memory: dict, most: int) -> None:
    """Once there are more than ``most`` entries, keep the earlier half: common words turn up first."""
    if len(memory) > most:
        for word in list(memory)[most // 2 :]:
            del memory[word]


class Encoder(dict):
    """Maps a stretch of text to its packed ids, remembering stretches and words seen before.

    Keys are what follows a single space: such a space always starts a word, so
    a text may be cut there without changing its words.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.long: set[str] = set()
        self.words = regex.compile(WORDS).findall
        self.spaces = re.compile(r" (?=\s|$)").search
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")").split if vocabulary.special else None
        self.marks = tuple(vocabulary.special)

    def learn(self, texts: list[str]) -> None:
        """Encode, all together, the stretches and words that these texts bring in.

        Long ones stay until the next call only, so the number of those remembered bounds their size.
        """
        for memory in (self, self.known):
            for word in [w for w in self.long if w in memory]:
                del memory[word]
            forget(memory, REMEMBERED)
        new = [s for s in set().union(*(t.split(" ") for t in texts)) if s not in self]
        words = list(map(self.words, map(" ".__add__, new)))
        self.known.update(self.vocabulary.encode_words(list(set().union(*words).difference(self.known))))
        known = self.known.__getitem__
        self.update((s, b"".join(map(known, w))) for s, w in zip(new, words))
        self.long = {w for w in set().union(new, *words) if len(w) > LONGEST}

    def pack(self, text: str) -> bytes:
        """The ids of a text that may not be cut at its spaces, or of a first stretch."""
        words = self.words(text)
        self.known.update(self.vocabulary.encode_words(list(set(words).difference(self.known))))
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        if self.special and any(m in text for m in self.marks):
            special = self.vocabulary.special
            return b"".join(np.int32(special[p]).tobytes() if p in special else self.plain(p) for p in self.special(text) if p)
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        if self.spaces(text):
            return self.pack(text)
        first, *rest = text.split(" ")
        try:
            return self.pack(first) + b"".join(map(self.__getitem__, rest))
        except KeyError:  # a stretch beside a special token, which learn() did not see alone
            self.learn([text])
            return self.plain(text)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        texts = [t or "" for t in texts]
        self.learn(texts)
        return list(map(self.encode, texts))


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, AT_ONCE at a time, so that a task holds little besides its batch."""
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def packed_ids(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    packed = encoder.encode_all(texts.to_pylist())
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def decoded_texts(tokens: pa.Array, ids: pa.ListArray) -> list[str]:
    """The text of each list of ids; the last of ``tokens`` is empty and stands for unknown ids."""
    flat = np.asarray(ids.flatten().fill_null(-1), dtype=np.int64)
    flat = np.where((flat < 0) | (flat >= len(tokens)), len(tokens) - 1, flat)
    found = tokens.take(pa.array(flat))
    ends = np.frombuffer(found.buffers()[1], dtype=np.int64)[found.offset : found.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    data = memoryview(found.buffers()[2] or b"")
    cuts = ends[np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])].tolist()
    return [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` with the token ids of the whole of ``text``.

    ``tokenizer_file`` is a byte-level BPE model in JSON, read once on the driver
    (a vocabulary, a few MB at most) and sent with the tasks. Strings of added
    tokens found in a text become those tokens. A null text counts as empty and
    gives an empty array; a column already named ``ids`` is replaced.
    """
    source = read_text(tokenizer_file)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(source))
        for part in pieces(batches):
            yield packed_ids(encoder, part)

    return docs.withColumn(ids, token_ids(F.col(text)))


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add column ``text`` decoded from the token ids, special tokens included.

    Bytes that are no UTF-8 become U+FFFD; null ids give an empty text; an id outside
    the vocabulary gives nothing.
    """
    source = read_text(tokenizer_file)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([*token_bytes(json.loads(source)), b""], pa.large_binary())
        for part in pieces(batches):
            yield pa.array(decoded_texts(tokens, part), pa.string())

    return docs.withColumn(text, decoded(F.col(ids)))


def encode_checked(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", same: str = "decodes") -> DataFrame:
    """As ``encode``, and add ``same``: whether the ids decode to the text. One step does both, so texts are handed over once."""
    source = read_text(tokenizer_file)

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(source))
        tokens = pa.array([*token_bytes(json.loads(source)), b""], pa.large_binary())
        for part in pieces(batches):
            found = packed_ids(encoder, part)
            equal = [a == (b or "") for a, b in zip(decoded_texts(tokens, found), part.to_pylist())]
            yield pa.StructArray.from_arrays([found, pa.array(equal, pa.bool_())], ["ids", "same"])

    return docs.withColumn("__checked", checked(F.col(text))).withColumns({ids: F.col("__checked.ids"), same: F.col("__checked.same")}).drop("__checked")


def run_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of both directions.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode(docs, file).drop("text")
    return decode(tokens, file, text="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
