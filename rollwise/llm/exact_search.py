"""Exact top-k search by integer inner product with columnar branch and bound.

Vectors lie in vertical layout, one array per dimension. Scores build up block of
dimensions by block; what the remaining dimensions can still add or take away is at most
the product of the remaining masses (norms) of query and vector. Candidates that
can't reach the k-th best guaranteed score are dropped, and the survivors' columns
are compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.llm.vectors import each_of, in_blocks, matrix, vector_rows

#: Dimensions added between two rounds of pruning.
DIMENSIONS = 16
FOUND = "query_id long, vec_id long, score long"


def remaining_mass(rows: np.ndarray) -> np.ndarray:
    """Norm of what is left of each row at every block boundary, boundaries first."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], DIMENSIONS), axis=1)
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]).T


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[list[np.ndarray], ...]:
    """The k best (query id, id, score) of these candidates for each query, ties to the smaller id."""
    columns = np.ascontiguousarray(vectors.T)
    mass, query_mass = remaining_mass(vectors), remaining_mass(queries)
    found: tuple[list[np.ndarray], ...] = ([], [], [])
    for start in range(0, len(queries), 64):
        first = queries[start : start + 64, :DIMENSIONS] @ columns[:DIMENSIONS]
        for i, score in enumerate(first, start):
            alive, kept = np.flatnonzero(ids != query_ids[i]), columns
            score = score[alive]
            pending = alive  # columns of ``kept`` that belong to the survivors
            for b in range(1, len(mass)):
                if len(alive) > k:
                    slack = mass[b][alive] * query_mass[b][i]
                    slack = slack * (1 + 1e-9) + 1e-6
                    bar = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                    hold = score + slack >= bar
                    alive, score, pending = alive[hold], score[hold], pending[hold]
                low = b * DIMENSIONS
                if len(alive) < 0.5 * kept.shape[1]:
                    kept, pending = kept[:, pending], np.arange(len(alive))
                more = queries[i, low : low + DIMENSIONS] @ kept[low : low + DIMENSIONS]
                score = score + (more if len(more) == len(alive) else more[pending])
            best = np.lexsort((ids[alive], -score))[:k]
            found[0].append(np.full(len(best), query_ids[i]))
            found[1].append(ids[alive[best]])
            found[2].append(score[best])
    return found


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, key: str = "vec_id", vector: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """For every query the k highest inner products over all other vectors: (query_id, rank, vec_id, score).

    Components are first turned into floor(scale * x). Ties go to the smaller id, fewer
    candidates give fewer rows, and a candidate with the query's own id is left out. Vectors that
    are null or hold null or non-finite components take no part; shorter vectors count as
    ending in zeros; queries that repeat an id are searched once. Scores are exact up to 2^53.

    Queries and candidates meet in pairs of blocks, each a task's worth, so nothing is
    broadcast and both may grow.
    """
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    candidates, parts = in_blocks(vector_rows(vectors, key, vector).withColumn("vector", scaled), "part", block_rows)
    asked, groups = in_blocks(vector_rows(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("vector", scaled), "ask", block_rows)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: tuple[list, ...] = ([], [], [])
        if len(left) and len(right):
            queries = matrix(right["vector"])
            rows = matrix(left["vector"], queries.shape[1])
            queries = matrix(right["vector"], rows.shape[1])
            if rows.shape[1] == 0:
                rows, queries = np.zeros((len(rows), 1)), np.zeros((len(queries), 1))
            found = block_top_k(right["id"].to_numpy(), queries, left["id"].to_numpy(), rows, k)
        ids = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in found[:2]]
        scores = np.clip(np.concatenate(found[2]), -(2.0**63), 2.0**63 - 1024).astype(np.int64) if found[2] else []
        return pa.Table.from_arrays([*ids, pa.array(scores, pa.int64())], names=["query_id", "vec_id", "score"])

    candidates = candidates.select("*", each_of("ask", groups))
    asked = asked.select("*", each_of("part", parts))
    found = candidates.groupBy("part", "ask").cogroup(asked.groupBy("part", "ask")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_exact_search(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The 5 best matches of each query vector (ids divisible by ``every``) among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % every == 0), k=5)
