"""Groups spelling variants: words one letter apart, and the common form that each belongs to.

Two words one edit apart have nearly the same letters: the squared distance of their
letter counts is at most two, and their lengths differ by at most one. Letters are dealt
into three sets, and one edit changes letters of at most two of them, so both words share
the counts of a whole set. Words that do form a block. Within it, the product of the
letter-count matrices of two adjacent lengths gives all squared distances at once, and
the few pairs within two are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import cut_lineage

#: Runs of these letters are words.
WORD = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters by falling frequency; each gets a column of its own and they are dealt into the sets in turn.
COMMON = "etaoinsrhdlucmfywgpbvkxqjz"
COLUMNS, SETS = 32, 3
#: Words that one task compares with as many others; larger blocks are divided.
BLOCK = 20_000
#: Distances computed at a time.
CELLS = 4_000_000


def text_words(docs: DataFrame, text: str = "text", word: str = "word") -> DataFrame:
    """One row for each word of each text, beside the other columns; only A to Z are lower-cased."""
    found = docs.withColumn(word, F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(1))))
    plain = F.octet_length(word) == F.length(word)
    return found.drop(*{text} - {word}).withColumn(word, F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER)))


def letter_columns() -> np.ndarray:
    """The count column of each code point, taken modulo 256; rare letters share columns."""
    rest = COLUMNS - len(COMMON)
    return np.array([COMMON.find(chr(c)) if chr(c) in COMMON else len(COMMON) + c % rest for c in range(256)])


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the words in one array, and the length of each word."""
    data = "".join(words.to_pylist()).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, np.uint32), pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)


def letter_counts(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(rows * COLUMNS + letter_columns()[points & 255], minlength=len(lengths) * COLUMNS).reshape(-1, COLUMNS)


def block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once for every letter set, keyed by a hash of its counts in that set."""
    factors = np.random.default_rng(5).integers(1, 1 << 62, COLUMNS)
    for batch in batches:
        counts = letter_counts(*code_points(batch.column("word")))
        for letters in range(SETS):
            own = np.arange(COLUMNS) % SETS == letters
            keys = (counts[:, own] * factors[own]).sum(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(keys), letters, np.int32)), pa.array(keys)], names=["word", "n", "letters", "key"])


def close_pairs(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two count matrices with a squared distance of at most two, from their product."""
    square = [(x * x).sum(1, keepdims=True) for x in (a, b)]
    left = np.hstack([-2 * a, square[0], np.ones_like(square[0])]).astype(np.float32)
    right = np.hstack([b, np.ones_like(square[1]), square[1]]).astype(np.float32).T.copy()
    step = max(1, CELLS // len(b))
    for start in range(0, len(a), step):
        i, j = np.divmod(np.flatnonzero(left[start : start + step] @ right <= 2), len(b))
        yield i + start, j


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced letter or, if ``b`` is longer, one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    front, back = a == b[:, :-1], a[:, ::-1] == b[:, :0:-1]
    same = [np.where(x.all(1), x.shape[1], x.argmin(1)) for x in (front, back)]
    return same[0] + same[1] >= a.shape[1]


def near_in_block(block: pa.Table) -> pa.Table:
    """For each word of a block with near words in it: how many, and the most frequent of them."""
    words = block.column("word").combine_chunks()
    points, lengths = code_points(words)
    counts, starts = letter_counts(points, lengths), np.cumsum(lengths) - lengths
    n, part = block.column("n").to_numpy(), block.column("part").to_numpy()
    letters, divided = block.column("letters")[0].as_py(), part.min() != part.max()
    rows = {length: np.flatnonzero(lengths == length) for length in np.unique(lengths).tolist()}
    spelled = {length: points[starts[r][:, None] + np.arange(length)] for length, r in rows.items()}
    found = [np.zeros((2, 0), np.int64)]
    for length, own in rows.items():
        for other in (length, length + 1):
            if other not in rows:
                continue
            for i, j in close_pairs(counts[own], counts[rows[other]]):
                if other == length:
                    i, j = i[i < j], j[i < j]
                ok = one_edit(spelled[length][i], spelled[other][j])
                i, j = own[i[ok]], rows[other][j[ok]]
                if divided:
                    i, j = i[part[i] != part[j]], j[part[i] != part[j]]
                # A pair may share several blocks; it counts in that of the first letter set with equal counts.
                differ = np.stack([(counts[i, s::SETS] != counts[j, s::SETS]).any(1) for s in range(SETS)])
                first = differ.argmin(0) == letters
                found.append(np.stack([i[first], j[first]]))
    i, j = np.concatenate(found, axis=1)
    i, j = np.concatenate([i, j]), np.concatenate([j, i])
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort([rank[j], -n[j], i])
    i, j = i[order], j[order]
    word, first, near = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return pa.table({"word": words.take(pa.array(word)), "n_near": pa.array(near), "best_n": pa.array(n[best]), "best": words.take(pa.array(best))})


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, n_near, best): for distinct words with frequency ``n``, the number of words one edit away
    and, as (n, word), the most frequent of these, ties to the smaller word. Words without any are absent.

    A block of more than ``block`` words is divided, and each part meets every other in a task of its own.
    """
    keyed = cut_lineage(words.select("word", "n").mapInArrow(block_keys, "word string, n long, letters int, key long"))
    large = keyed.groupBy("letters", "key").count().filter(F.col("count") > block)
    parts = large.select("letters", "key", F.ceil(F.col("count") / block).cast("int").alias("parts"))
    placed = keyed.join(parts, ["letters", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")
    found = tiles.groupBy("letters", "key", "low", "high").applyInArrow(near_in_block, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): for words with a ``form``, the last one on the way from form to form.

    Each round doubles the number of steps taken. Forms must not lead in a circle.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if not moved.filter("moved").head(1):
            return roots


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 5, rarest: int = 3, ratio: int = 2) -> DataFrame:
    """Near words, usual form and root of every distinct word.

    ``words`` has one row per occurrence. Words of fewer than ``shortest`` letters or
    ``rarest`` occurrences, and nulls, take no part. Two words are near if one letter added,
    left out or replaced turns one into the other. The form of a word is its most frequent
    near word (ties: the smaller), if that is at least ``ratio`` times as frequent, else null;
    its root is the last word on the way from form to form, and the word itself without one.

    Returns (word, form, root, n, n_near, form_n). An empty table gives an empty result.
    """
    counted = words.select(F.col(word).alias("word")).filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    known = cut_lineage(counted.filter(F.col("n") >= rarest))
    has_form = F.col("best.n") >= ratio * F.col("n")
    found = known.join(near_words(known), "word", "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best.n")).alias("form_n")
    )
    found = cut_lineage(found)
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
