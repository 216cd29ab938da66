"""Neighbours and drift against plain calculations on small made-up tables."""

import numpy as np
import pytest

from rollwise.operators.drift import column_drift
from rollwise.operators.neighbours import neighbour_mean, plan_cells

K = 7


def plain_mean(rows):
    """(count, mean label) of the nearest labelled rows of each row, by comparing all of them."""
    out = {}
    for key, label, *at in rows:
        others = [(sum((a - b) ** 2 for a, b in zip(at, o[2:])), o[0], o[1]) for o in rows if o[0] != key and o[1] is not None]
        near = [y for _, _, y in sorted(others)[:K]]
        out[key] = (len(near), pytest.approx(np.mean(near)) if near else None)
    return out


def found_mean(spark, rows, cell_size):
    df = spark.createDataFrame(rows, "id long, label double, x double, y double")
    found = neighbour_mean(df, "id", ["x", "y"], "label", K, "n", "rate", cell_size)
    return {r["id"]: (r["n"], r["rate"]) for r in found.collect()}


def test_few_places_still_give_work_to_all_cores(spark):
    places = spark.range(4000).selectExpr("cast(id % 80 as double) x", "cast(id as double) y")
    assert plan_cells(places, 4000).count >= min(8, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("cell_size", [10, 60, 4000])
def test_neighbours_equal_a_comparison_of_all_rows(spark, cell_size):
    rng = np.random.default_rng(3)
    places = np.vstack([
        rng.normal(size=(200, 2)),
        np.zeros((90, 2)),  # a crowded place
        rng.integers(-3, 4, (80, 2)),  # many equal distances
        [[500.0, -300.0], [0.0, 1e6]],  # far from all others
    ])
    labels = [None if rng.random() < 0.3 else float(rng.random() < 0.4) for _ in places]
    rows = [(int(i), y, float(a), float(b)) for i, y, (a, b) in zip(rng.permutation(len(places)), labels, places)]
    assert found_mean(spark, rows, cell_size) == plain_mean(rows)


def test_neighbours_of_few_rows(spark):
    assert found_mean(spark, [], 10) == {}
    assert found_mean(spark, [(1, 1.0, 0.0, 0.0)], 10) == {1: (0, None)}
    assert found_mean(spark, [(1, 1.0, 0.0, 0.0), (2, None, 0.0, 0.0), (3, 0.0, 2.0, 0.0)], 10) == {1: (1, 0.0), 2: (2, 0.5), 3: (1, 1.0)}


def test_own_label_never_counts(spark):
    rows = [(i, float(i % 3 == 0), float(i // 12), 0.0) for i in range(60)]
    before = found_mean(spark, rows, 10)
    for changed in (0, 11, 30):
        other = [(i, 1 - y if i == changed else y, a, b) for i, y, a, b in rows]
        assert found_mean(spark, other, 10)[changed] == before[changed]


def test_drift_of_small_columns(spark):
    schema = "n int, t string, same double, gone int"
    left = spark.createDataFrame([(1, "a", 1.0, None), (2, "a", 2.0, None), (3, None, None, None), (None, "b", 2.0, None)], schema)
    right = spark.createDataFrame([(3, "a", 2.0, 1), (4, "A", 1.0, 2), (None, None, 2.0, 3), (None, None, None, 4)], schema)
    expected = {"n": ("numeric", 0.25, 0.5, 2 / 3), "t": ("text", 0.25, 0.5, 0.5), "same": ("numeric", 0.25, 0.25, 0.0), "gone": ("numeric", 1.0, 0.0, None)}
    there = {r[0]: tuple(r[1:]) for r in column_drift(left, right, left.columns).collect()}
    back = {r[0]: (r[1], r[3], r[2], r[4]) for r in column_drift(right, left, left.columns).collect()}
    for found in (there, back):
        assert found.keys() == expected.keys()
        for name, (kind, *numbers) in expected.items():
            assert found[name][0] == kind
            assert found[name][1:] == tuple(x if x is None else pytest.approx(x) for x in numbers)
    empty = column_drift(left, right.limit(0), left.columns).collect()
    assert len(empty) == 4 and all(r["DISTANCE"] is None for r in empty)
