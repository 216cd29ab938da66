"""Token counts against the tokenizers library, with pieces small enough to need joining."""

import os
import random

import pytest

from rollwise.llm.token_counts import count_tokens

PARTS = ["hello", "it's", "don't", "'", " ", "  ", "\n", "1234", "é", "é", "́", "<|endoftext|>", "<|end", "漢字", "，", "가", "!!", "İ", " ", "'ll", "½", "a̸", "|>"]


@pytest.mark.parametrize("piece, overlap", [(32_768, 512), (200, 40), (90, 10)])
def test_counts_equal_the_library(spark, piece, overlap):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, rng = Tokenizer.from_file(file), random.Random(3)
    texts = [None, "", " " * 3000, "a" * 3000, "漢字，" * 700, "z1" * 500]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 500))) for _ in range(120)]
    rows = [(i, t, -1, -1) for i, t in enumerate(texts)]
    rows += [rows[6], (None, texts[7], -1, -1)]  # a repeated row and one without an id
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, row int")
    got = count_tokens(docs, file, piece=piece, overlap=overlap).select("doc_id", "text", "n_tokens", "row").collect()
    want = [(i, t, len(model.encode(t or "", add_special_tokens=False).ids), -1) for i, t, _, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert count_tokens(spark.createDataFrame([], "text string"), file).collect() == []
