"""From raw documents to token ids for training.

Toxic documents go, one document of each near-duplicate group stays, passages that
occurred earlier are cut, sources are mixed to their target weights, and the result
is encoded. Each stage takes the documents that the one before it kept; all but the
last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import bpe, mixing, simhash, suffix_dedup, toxicity
from rollwise.session import output_dir

#: Documents with at least this toxicity score are rejected.
TOXIC = 0.3


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents with their text, and its length where they have one, taken from another column."""
    changed = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns if c != text))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is low; the model is trained on the labelled ones."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.toxicity_scores(docs, model, out="__score").filter(F.col("__score") < TOXIC).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and those without an id."""
    extra = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage that is covered by 100-byte strings found earlier; a text may end up empty."""
    cut = suffix_dedup.remove_repeats(docs, kept="__kept", as_text=True).withColumn("__text", F.when(F.col("text").isNotNull(), F.col("__kept.rest")))
    return with_text(cut.drop("__kept"), "__text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target in whole documents; one taken twice gives two rows."""
    return mixing.mixed_documents(docs, whole=True)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"), file)
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table, storing what each keeps for the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
