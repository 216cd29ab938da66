"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt to shards, and each shard gets a graph of its own. Greedy searches
propose neighbours for every vector; pruning takes the nearest proposal and drops all
that are nearer to it, by a relaxed factor, than to the vector, which keeps edges
diverse. A query walks each shard's graph with a beam, and the shards' results merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollwise.llm.vectors import each_of, in_blocks, matrix, vector_rows
from rollwise.session import cut_lineage

#: Edges of a node, nodes that a walk keeps in view, and how far pruning is relaxed.
EDGES, BEAM, RELAXED = 32, 64, 1.2
#: Nodes beside the centre where walks begin.
ENTRIES = 16
#: Nodes expanded in one step of a walk, and walks made side by side.
STEP, TOGETHER = 4, 256
NODES = "part int, node int, ids array<long>, vector array<double>, edges array<int>"


def distances(points: np.ndarray, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distance of each target to the points in its row."""
    gap = points[rows] - targets[:, None, :]
    return np.einsum("ijk,ijk->ij", gap, gap)


def walk(points: np.ndarray, edges: np.ndarray, starts: np.ndarray, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beam search for each target: the nearest nodes found, their squared distances, and the nodes expanded.

    Node number len(points) stands for none.
    """
    n, count = len(points), len(targets)
    rows = np.arange(count)[:, None]
    padded = np.vstack([points, np.full((1, points.shape[1]), np.inf, points.dtype)])
    links = np.vstack([edges, np.full((1, edges.shape[1]), n)])
    seen = np.zeros((count, n + 1), bool)
    seen[:, starts] = seen[:, n] = True
    view = np.full((count, beam), n)
    view[:, : len(starts)] = starts
    far = np.full((count, beam), np.inf, points.dtype)
    far[:, : len(starts)] = distances(points, view[:, : len(starts)], targets)
    opened, path = np.zeros((count, beam), bool), []
    while True:
        rank = np.where(opened | (view == n), np.inf, far)
        at = np.argpartition(rank, STEP - 1, axis=1)[:, :STEP]
        usable = np.isfinite(rank[rows, at])
        if not usable.any():
            return view, far, np.hstack(path)
        opened[rows, at] |= usable
        now = np.where(usable, view[rows, at], n)
        path.append(now)
        new = np.sort(links[now].reshape(count, -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new[seen[rows, new]] = n
        seen[rows, new] = True
        with np.errstate(invalid="ignore"):
            gaps = np.where(new == n, np.inf, distances(padded, new, targets))
        view, far, opened = np.hstack([view, new]), np.hstack([far, gaps]), np.hstack([opened, np.zeros(new.shape, bool)])
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        view, far, opened = view[rows, best], far[rows, best], opened[rows, best]


def prune(points: np.ndarray, nodes: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Choose up to EDGES diverse neighbours for each node out of its row of proposals."""
    n, rows = len(points), np.arange(len(nodes))
    pool = np.sort(np.where(pool == nodes[:, None], n, pool), axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = n
    held = points[np.minimum(pool, n - 1)]
    gap = held - points[nodes][:, None, :]
    left = np.where(pool == n, np.inf, np.einsum("ijk,ijk->ij", gap, gap))
    own = left.copy()
    chosen = np.full((len(nodes), EDGES), n)
    for e in range(EDGES):
        nearest = left.argmin(1)
        there = np.isfinite(left[rows, nearest])
        if not there.any():
            break
        chosen[there, e] = pool[rows, nearest][there]
        gap = held - held[rows, nearest][:, None, :]
        left[RELAXED**2 * np.einsum("ijk,ijk->ij", gap, gap) <= own] = np.inf
        left[rows, nearest] = np.inf
    return chosen


def entry_points(points: np.ndarray) -> np.ndarray:
    """The nodes where walks begin: the one nearest to the centre, and some spread over the shard.

    From the centre alone, a walk may not get out of a dense cluster there.
    """
    centre = ((points - points.mean(0)) ** 2).sum(1).argmin()
    return np.union1d([centre], np.linspace(0, len(points) - 1, ENTRIES).astype(int))


def build_graph(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """The edges of each node, padded with len(points)."""
    n, random = len(points), np.random.default_rng(seed)
    edges = np.full((n, EDGES), n)
    few = min(EDGES // 2, n - 1)
    if few > 0:
        edges[:, :few] = (np.arange(n)[:, None] + random.integers(1, n, (n, few))) % n
    starts = entry_points(points)
    for nodes in np.array_split(random.permutation(n), -(-n // TOGETHER)):
        view, _, path = walk(points, edges, starts, points[nodes], BEAM)
        edges[nodes] = chosen = prune(points, nodes, np.hstack([view, path, edges[nodes]]))
        # The chosen neighbours get an edge back; a node that has too many then chooses again.
        source, target = np.repeat(nodes, EDGES), chosen.ravel()
        source, target = source[target < n], target[target < n]
        order = np.lexsort((((points[source] - points[target]) ** 2).sum(1), target))
        source, target = source[order], target[order]
        turn = np.arange(len(target)) - np.searchsorted(target, target)
        near = turn < 2 * EDGES
        again, row = np.unique(target[near], return_inverse=True)
        back = np.full((len(again), 2 * EDGES), n)
        back[row, turn[near]] = source[near]
        edges[again] = prune(points, again, np.hstack([edges[again], back]))
    return edges


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", shard_rows: int = 5000) -> tuple[DataFrame, int]:
    """Store a graph for each shard of about ``shard_rows`` vectors: a row for each distinct vector.

    All rows are indexed; equal vectors share a node that lists their ids. Null and zero
    vectors and those with null or non-finite components are left out. Returns the
    node table and the number of shards.
    """
    rows = vector_rows(vectors, key, vector).filter(F.exists("vector", lambda x: x != 0))
    rows, shards = in_blocks(rows, "part", shard_rows)

    def build(shard: pa.Table) -> pa.Table:
        ids, values = shard["id"].to_numpy(), matrix(shard["vector"])
        distinct, node = np.unique(values, axis=0, return_inverse=True)
        order = np.lexsort((ids, node.ravel()))
        owners = np.split(ids[order], np.flatnonzero(np.diff(node.ravel()[order])) + 1)
        edges = build_graph(distinct.astype(np.float32))
        columns = [pa.array([shard["part"][0].as_py()] * len(distinct), pa.int32()), pa.array(range(len(distinct)), pa.int32()), pa.array(owners, pa.list_(pa.int64())), pa.array(list(distinct), pa.list_(pa.float64())), pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))]
        return pa.Table.from_arrays(columns, names=["part", "node", "ids", "vector", "edges"])

    return cut_lineage(rows.groupBy("part").applyInArrow(build, NODES)), shards


def search_index(index: DataFrame, shards: int, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", block_rows: int = 8192) -> DataFrame:
    """The k nearest vectors found for each query: (query_id, rank, vec_id, score), score being the distance.

    A vector with the query's own id is left out, ties go to the smaller id, and queries that
    could not be indexed are not searched. Queries visit every shard, in blocks.
    """
    asked = vector_rows(queries, key, vector).filter(F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    asked, groups = in_blocks(asked, "ask", block_rows)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            left = left.sort_by("node")
            exact, targets = matrix(left["vector"]), matrix(right["vector"])
            width = max(exact.shape[1], targets.shape[1])
            exact, targets = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (exact, targets))
            points, edges, owners = exact.astype(np.float32), np.array(left["edges"].to_pylist()), left["ids"].to_pylist()
            starts, names = entry_points(points), right["id"].to_pylist()
            for low in range(0, len(targets), TOGETHER):
                view, far, _ = walk(points, edges, starts, targets[low : low + TOGETHER].astype(np.float32), max(2 * BEAM, 2 * k))
                for i, near in enumerate(np.take_along_axis(view, far.argsort(1), 1)[:, : k + 1], low):
                    near = near[near < len(points)]
                    true = np.sqrt(((exact[near] - targets[i]) ** 2).sum(1)).tolist()
                    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
                    best = sorted((d, v) for d, node in zip(true, near.tolist()) for v in owners[node][: k + 1] if v != names[i])
                    found += [(names[i], v, d) for d, v in best[:k]]
        columns = [pa.array([f[c] for f in found], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
        return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])

    cells = index.select("*", each_of("ask", groups)).groupBy("part", "ask")
    found = cells.cogroup(asked.select("*", each_of("part", shards)).groupBy("part", "ask")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_graph_search(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The 10 nearest vectors found for each query vector (ids divisible by ``every``)."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    index, shards = build_index(vectors)
    return search_index(index, shards, vectors.filter(F.col("vec_id") % every == 0), k=10)
