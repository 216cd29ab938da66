"""Vector searches against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rollwise.llm.exact_search import exact_top_k
from rollwise.llm.graph_search import build_index, search_index

VECTORS = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    rows = random.normal(0, 0.2, (700, 40)).astype(np.float32)
    rows[100:400] = rows[100]  # a large group of copies
    rows[400:500] = rows[400] + random.normal(0, 0.01, (100, 40))
    return rows


def table(spark, vectors):
    nan, inf = float("nan"), float("inf")
    odd = [(9000, None, 1), (9050, [0.1, None] * 20, 1), (9100, [nan] * 40, 1), (9150, [inf] + [0.0] * 39, 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, VECTORS)


def test_exact_search_equals_brute_force(spark, vectors):
    df, whole = table(spark, vectors), np.floor(256 * vectors.astype(float)).astype(int)
    found: dict[int, list] = {}
    for r in exact_top_k(df, df.filter("vec_id % 50 = 0"), k=5, block_rows=150).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: sorted(((i, int(s)) for i, s in enumerate(whole @ whole[q]) if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 700, 50)}
    assert exact_top_k(df.limit(0), df, k=5).count() == 0
    assert exact_top_k(df.limit(3), df.limit(3), k=5).count() == 6


def test_graph_search_finds_nearest(spark, vectors):
    df = table(spark, np.vstack([vectors, np.zeros((1, 40), np.float32)]))
    index, shards = build_index(df, shard_rows=300)
    found = search_index(index, shards, df.filter("vec_id % 20 = 0"), k=10).collect()
    hits = total = 0
    for q in range(0, 700, 20):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        near = [i for i in np.lexsort((np.arange(700), far)) if i != q][:10]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(r.score == pytest.approx(far[r.vec_id], abs=1e-12) for r in mine)
        hits, total = hits + len({r.vec_id for r in mine} & set(near)), total + 10
    assert hits / total >= 0.9
    index, shards = build_index(df.limit(0))
    assert search_index(index, shards, df).count() == 0
    index, shards = build_index(df.limit(1))
    assert search_index(index, shards, df.limit(1)).count() == 0
