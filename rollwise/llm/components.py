"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """One round of contraction: hang every node's neighbours on its smallest neighbour.

    First the larger neighbours of each node, then the smaller ones. Minima are
    pre-aggregated, so a node with very many links costs no task more than others.
    """
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u")
    return small.select("u", F.col("m").alias("v")).union(small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (u, v) between 64-bit nodes, return (node, component), component being its smallest node.

    Nodes without links are absent; links to oneself, repeated and reversed links
    and an empty table are fine. Every round is stored in the shared checkpoint
    folder; rounds grow with the logarithm of a component's width.
    """
    print_of = [F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")]
    links = cut_lineage(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = links.agg(*print_of).first()
    while True:
        links = cut_lineage(_stars(links))
        now = links.agg(*print_of).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
