"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    story = " ".join(f"word{i % 97} and{i % 31}" for i in range(300))
    texts = [story, story + " end", None, "", "plain short text", "start " + story[500:900]]
    docs = spark.createDataFrame([(i, t, "en", "a", 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long, score string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        if name != "token_ids":
            assert docs.columns == before
    assert ids["toxicity"] == [0, 1, 2, 3, 4, 5]
    assert ids["near_duplicates"] == [0, 2, 4, 5]
    assert all(r.decodes for r in docs.collect())
    cut = spark.read.parquet(f"{tmp_path}/repeated_passages").filter("doc_id = 5").first()
    assert len(cut.text) < 20 and cut.n_chars == len(cut.text)
