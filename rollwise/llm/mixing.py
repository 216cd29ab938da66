"""Mixing document sources to target weights.

Sources get word targets from their weights. Documents are dealt to shards by a
seeded hash; in every shard, equal blocks of words are awarded to the sources one
by one to the highest quotient target / (2 won + 1) (Sainte-Lague), which gives
each source an integer quota of blocks there. A source's documents in a shard form
a ring in seeded order, and the quota is taken as a run of blocks from a seeded
start, passing over a document twice at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a document may be taken.
MOST = 2


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """(source, source_size, target) for documents with ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn. Together they
    get ``share`` times all words; no target exceeds ``MOST`` times its source, and what
    that leaves over is shared again by weight. One row per source is ordered at once.
    """
    by_name, by_fill = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("fill", F.asc_nulls_last("source"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
    sources = sources.withColumn("most", MOST * F.col("source_size")).withColumn("fill", F.col("most") / F.col("weight"))
    everything = Window.partitionBy()
    # The level is what a weight of 1 gets once the sources that fill up earlier have stopped.
    filled = F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - filled) / open_weight
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def block_quotas(cells: DataFrame, block: int) -> DataFrame:
    """Add the number of blocks won by each (shard, source) cell, by highest quotients within the shard.

    Most blocks are certain: at a divisor high enough to hand out too few, and at one
    low enough to hand out too many, each cell's count is a rounded division. Only the
    blocks between the two, about two per source, are ranked.
    """
    shard = Window.partitionBy("shard")
    parties, votes = F.count("*").over(shard), F.sum("votes").over(shard)
    cells = cells.withColumn("blocks", F.round(votes / block).cast("long")).withColumn("slack", parties / 2).withColumn("all", votes)

    def at(blocks: Column) -> Column:
        return F.when((blocks > 0) & (F.col("all") > 0), F.floor(F.col("votes") * blocks / F.col("all") + 0.5)).otherwise(0).cast("long")

    cells = cells.withColumn("sure", at(F.col("blocks") - F.col("slack"))).withColumn("top", at(F.col("blocks") + F.col("slack")))
    cells = cells.withColumn("left", F.col("blocks") - F.sum("sure").over(shard))
    contested = cells.filter("top > sure").withColumn("block", F.explode(F.sequence(F.col("sure") + 1, "top")))
    rank = F.row_number().over(shard.orderBy(F.desc(F.col("votes") / (2 * F.col("block") - 1)), F.asc_nulls_last("source")))
    won = contested.withColumn("rank", rank).filter("rank <= left").groupBy(F.col("shard").alias("s"), F.col("source").alias("o")).agg(F.count("*").alias("won"))
    same = (F.col("shard") == F.col("s")) & F.col("source").eqNullSafe(F.col("o"))
    return cells.join(won, same, "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("s", "o", "won", "blocks", "slack", "all", "sure", "top", "left")


def place(
    docs: DataFrame, carry: list[str], key: str, source: str, text: str,
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, block: int = 16, shard_words: int = 2_000_000, source_words: int = 10_000, seed: int = 7,
) -> DataFrame:
    """Every row as a struct ``row`` of the columns ``carry``, with its size, source_size, target and pieces.

    Rows are dealt with one by one, so those without an id or with that of another one stay
    apart. Shards hold about ``shard_words``, and a source at least ``source_words`` in each of its shards.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"), F.col(source).alias("source"), F.col(key).alias("id"), size.alias("size"), F.xxhash64(F.lit(seed), key, text).alias("draw"))
    sized = cut_lineage(rows.select("source", "size", "draw"))  # a few bytes a document
    shards = -(-(sized.agg(F.sum("size")).first()[0] or 0) // shard_words) or 1

    # A source spreads over no more shards than it can fill, so that rounding to blocks hardly moves it from its target.
    spread = F.greatest(F.lit(1), F.least(F.lit(shards), F.floor(F.col("source_size") / source_words)))
    first = F.pmod(F.xxhash64(F.lit(seed + 1), "source"), F.lit(shards))
    targets = cut_lineage(source_targets(sized, weights, share).withColumns({"spread": spread, "first": first}).withColumnRenamed("source", "of"))
    shard = F.pmod(F.col("first") + F.pmod(F.shiftright("draw", 8), "spread"), F.lit(shards))

    def dealt(documents: DataFrame) -> DataFrame:
        return documents.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", shard)

    cells = dealt(sized).groupBy("source", "shard").agg(F.sum("size").alias("ring"), *(F.first(c).alias(c) for c in ("source_size", "target")))
    cells = block_quotas(cells.withColumn("votes", F.when(F.col("ring") > 0, F.col("target") * F.col("ring") / F.col("source_size")).otherwise(0.0)), block)
    starts = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.greatest(F.ceil(F.col("ring") / block), F.lit(1))) * block
    run = F.least(F.col("quota") * block, MOST * F.col("ring"))
    cells = cells.select(F.col("source").alias("c_source"), F.col("shard").alias("c_shard"), "ring", starts.alias("start"), run.alias("run"))

    found = dealt(rows).join(cells, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("shard") == F.col("c_shard")))
    ring = Window.partitionBy("source", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("begin", F.sum("size").over(ring) - F.col("size"))

    def piece(turn: int) -> Column:
        """The words of this document that the run passes on the ring's given turn."""
        offset = F.col("begin") + turn * F.col("ring")
        low = F.greatest(F.col("start") - offset, F.lit(0))
        high = F.least(F.col("start") + F.col("run") - offset, F.col("size"))
        return F.struct(low.cast("long").alias("from"), high.cast("long").alias("to"))

    pieces = F.filter(F.array(*(piece(k) for k in range(MOST + 1))), lambda p: p["to"] > p["from"])
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["to"] - p["from"])
    return found.withColumn("pieces", pieces).select("row", "size", "source_size", "target", taken.alias("taken"), "pieces")


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options: object) -> DataFrame:
    """Decide how much of every document the mix takes; ``options`` are those of ``place``.

    Returns (doc_id, source, size, source_size, target, taken, pieces): sizes in words,
    ``taken`` with repeats, and ``pieces`` the word ranges [from, to) to emit. Null texts
    count 0 words and are never taken; a null source is a source of its own. The
    same rows and seed give the same mix.
    """
    found = place(docs, [key, source], key, source, text, **options)
    return found.select(F.col("row")[key].alias("doc_id"), F.col("row")[source].alias("source"), "size", "source_size", "target", "taken", "pieces")


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", whole: bool = False, **options: object) -> DataFrame:
    """The documents as the mix takes them, in their own columns: one row for each pass over a document.

    A document at the end of a run is cut to the words taken, with the white space between
    them. With ``whole``, texts stay as they are, and a document is taken as many times as
    comes nearest to its words taken, half a time counting as one.
    """
    found = place(docs, docs.columns, key, source, text, **options).filter("taken > 0")
    if whole:
        times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
        return found.withColumn("time", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
    found = found.withColumn("piece", F.explode("pieces"))
    start, end, own = F.col("piece")["from"], F.col("piece")["to"], F.col("row")[text]
    words = F.regexp_extract_all(own, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.rtrim(F.array_join(F.slice(words, (start + 1).cast("int"), (end - start).cast("int")), ""), F.lit(" \t\n\x0b\x0c\r"))
    left = F.when((start == 0) & (end == F.col("size")), own).otherwise(cut)
    return found.select(*(left.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
