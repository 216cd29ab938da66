"""Token counts of whole texts, huge documents included.

A text of up to ``PIECE`` characters is encoded by one task. A longer one is cut into
pieces that overlap, which any tasks encode, each token with its offset. Two neighbours
are joined at a place in their overlap that no token of either piece crosses and where
the tokeniser always ends a word, whatever comes before or after: tokens before it count
in the left piece, the others in the right one. Documents with an overlap that holds no
such place, such as one long unbroken string, are cut anew with wider overlaps.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm.bpe import forget, read_text
from rollwise.llm.token_files import WordEncoder
from rollwise.session import cut_lineage

#: Characters of a piece, those that it shares with the next one included.
PIECE = 32_768
#: Characters that neighbouring pieces share at first, and how much wider they get on failure.
OVERLAP, WIDER = 512, 8
#: Distinct stretches between spaces whose counts a task remembers before it forgets the later half.
REMEMBERED = 400_000
#: Places in an overlap that are offered to the neighbouring piece, from its middle on.
PLACES = 16
PLACE = "array<struct<at: long, before: long>>"


def kind(c: str) -> str:
    """Whether a character is a letter, a number, white space or another one, as words tell them apart."""
    return " " if c.isspace() else unicodedata.category(c)[0] if unicodedata.category(c)[0] in "LN" else "."


def ends_word(left: str, right: str) -> bool:
    """Whether a word always ends between two characters.

    White space belongs to no word, numbers stand alone, and runs of letters and of other
    characters end where the next begins. An apostrophe may open an ending such as 's, and
    marks and medial Hangul letters may merge with the character before them.
    """
    if left.isspace():
        return True
    if unicodedata.category(right)[0] == "M" or "ᅠ" <= right <= "ᇿ" or left == "'":
        return False
    return kind(left) != kind(right) or kind(left) == "N"


def places(text: str, first: int, last: int, starts: np.ndarray, ends: np.ndarray, offset: int) -> list[dict[str, int]]:
    """Where ``text`` may be parted between two positions, and how many tokens lie before."""
    found, middle = [], (first + last) // 2
    for at in sorted(range(max(first, 1), min(last, len(text))), key=lambda p: abs(p - middle)):
        if ends_word(text[at - 1], text[at]):
            before = int(np.searchsorted(starts, at))
            if before == 0 or ends[before - 1] <= at:
                found.append({"at": offset + at, "before": before})
                if len(found) == PLACES:
                    break
    return found


def count_short(docs: DataFrame, source: str, text: str, out: str) -> DataFrame:
    """Add the counts of texts that one task can encode; each distinct stretch between spaces is encoded once."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(source, "<u4")
        known = encoder.known
        for batch in batches:
            found = []
            for start in range(0, len(batch), 1000):
                group = [t.split(" ") for t in batch.slice(start, 1000).to_pylist()]
                forget(known, REMEMBERED)
                encoder.learn(list(set().union(*group).difference(known)))
                found += [sum(map(len, map(known.__getitem__, stretches))) // 4 for stretches in group]
            yield pa.array(found, pa.int64())

    return docs.withColumn(out, counts(F.coalesce(F.col(text), F.lit(""))))


def cut(docs: DataFrame, piece: int, overlap: int) -> DataFrame:
    """(row, i, start, last, piece): the overlapping pieces of each text, spread over all tasks."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, step = row["text"], piece - overlap
                starts = range(0, max(1, len(text) - overlap), step)
                for first in range(0, len(starts), 64):
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row["row"], "i": i, "start": at, "last": i == len(starts) - 1, "piece": text[at : at + piece]} for i, at in enumerate(starts[first : first + 64], first)]
                    )

    return docs.select("row", "text").mapInArrow(pieces, "row long, i long, start long, last boolean, piece string").repartition("row", "i")


def encode_pieces(pieces: DataFrame, source: str, overlap: int) -> DataFrame:
    """(row, i, last, n, head, tail): each piece's tokens, and where it may be parted in its two overlaps."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives this task one core
        model = Tokenizer.from_str(source)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                rows = batch.slice(start, 16).to_pylist()
                out = []
                for row, found in zip(rows, model.encode_batch([r["piece"] for r in rows], add_special_tokens=False)):
                    spans, text = np.array(found.offsets, np.int64).reshape(-1, 2), row.pop("piece")
                    ends = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
                    place = lambda a, b: places(text, a, b, spans[:, 0], ends, row["start"])
                    out.append({"row": row["row"], "i": row["i"], "n": len(spans), "head": place(0, overlap) if row["i"] else [], "tail": [] if row["last"] else place(len(text) - overlap, len(text))})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    place = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))
    schema = pa.schema([("row", pa.int64()), ("i", pa.int64()), ("n", pa.int64()), ("head", place), ("tail", place)])
    return pieces.mapInArrow(encode, f"row long, i long, n long, head {PLACE}, tail {PLACE}")


def join_pieces(encoded: DataFrame) -> DataFrame:
    """(row, n_tokens): the tokens of each text, or null where two neighbours share no place to part them."""
    right = encoded.filter("i > 0").select("row", (F.col("i") - 1).alias("i"), "head")
    both = encoded.join(right.withColumnRenamed("head", "next"), ["row", "i"], "left")
    at = F.array_intersect(F.col("tail.at"), F.col("next.at"))
    before = lambda side: F.get(F.filter(side, lambda p: p["at"] == F.col("at")), F.lit(0))["before"]
    parted = both.withColumn("at", F.try_element_at(at, F.lit(1)))
    # Tokens of the left piece beyond the place, and of the right piece before it, are counted twice.
    twice = F.when(F.col("next").isNull(), 0).otherwise(F.col("n") - before("tail") + before("next"))
    total = parted.select("row", (F.col("n") - twice).alias("n")).groupBy("row").agg(F.sum("n").alias("n"), F.bool_and(F.col("n").isNotNull()).alias("whole"))
    return total.select("row", F.when(F.col("whole"), F.col("n")).alias("n_tokens"))


def count_long(docs: DataFrame, source: str, piece: int, overlap: int) -> DataFrame:
    """(row, n_tokens) for distinct ``row`` and any ``text``; overlaps widen until every text is joined."""
    found = None
    while True:
        encoded = cut_lineage(encode_pieces(cut(docs, piece, overlap), source, overlap))  # read twice, as left and right neighbours
        counted = cut_lineage(join_pieces(encoded))
        whole = counted.filter("n_tokens IS NOT NULL")
        found = whole if found is None else found.union(whole)
        failed = counted.filter("n_tokens IS NULL")
        if not failed.head(1):
            return found
        docs, overlap = docs.join(failed.select("row"), "row", "left_semi"), overlap * WIDER
        piece = max(piece, 4 * overlap)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens", piece: int = PIECE, overlap: int = OVERLAP) -> DataFrame:
    """Add ``out``, the number of tokens of the whole of ``text``.

    ``tokenizer_file`` is a model of the tokenizers library that drops white space and
    whose words hold letters, one number or other characters. No tokens are added at the
    beginning or end; the strings of special tokens in a text count as one each. Null and
    empty texts have none. A column already named ``out`` is replaced; all rows stay,
    repeated ones too.
    """
    source = read_text(tokenizer_file)
    # A special token must not span an overlap, or neither piece would see it whole.
    overlap = max([overlap, *(2 * len(t["content"]) for t in json.loads(source).get("added_tokens", []))])
    piece = max(piece, 2 * overlap)
    rest = docs.drop(out)
    long = F.coalesce(F.length(text), F.lit(0)) > piece
    short = count_short(rest.filter(~long), source, text, out)
    numbered = cut_lineage(rest.filter(long).select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.struct(*rest.columns).alias("own")))
    counted = count_long(numbered, source, piece, overlap)
    joined = numbered.select("row", "own").join(counted, "row").select("own.*", F.col("n_tokens").alias(out))
    return short.unionByName(joined)


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, file).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
