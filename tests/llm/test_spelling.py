"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from rollwise.llm.spelling import near_words, spelling_variants, text_words

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences: list[str]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 5 and n >= 3}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in others.items() if v}
    forms = {w: f for w, f in forms.items() if counts[f] >= 2 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, n, len(others[w]), counts[forms[w]] if w in forms else None)
    return out


def made_up_words() -> list[str]:
    rng = random.Random(4)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(4, 7))) for _ in range(300)]
    words += ["œuvre", "ouvre", "漢字漢字漢", "漢字漢字字", "aaaaa", "aaaaaa", "aaaaaaa"]
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 5, 9, 20, 41]))]


def test_variants_equal_a_full_comparison(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    got = {r["word"]: tuple(r[c] for c in COLUMNS[1:]) for r in spelling_variants(table).collect()}
    assert got == expected(words)


def test_divided_blocks_find_the_same_pairs(spark):
    counts = Counter(made_up_words())
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    whole, divided = (sorted(map(tuple, near_words(table, block=b).collect())) for b in (20_000, 7))
    assert whole and whole == divided


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÀB-c it's", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, word string")
    assert [(r["doc_id"], r["word"]) for r in text_words(docs).collect()] == [(1, "Été"), (1, "Àb"), (1, "c"), (1, "it"), (1, "s")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
