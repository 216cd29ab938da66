"""The mean label of the nearest labelled rows, exact and for tables of any size.

Space is cut into cells of about equally many points. From the labelled rows in
a cell follows how far away the neighbours of its points can lie at most. Every
labelled row then goes to all cells within whose reach it lies, and each cell
finds the neighbours of its points among the rows that it gets, batch by batch.
Rows at the same place share one search, so a crowded place costs no more than
any other. A lone place far from all others may be sent most labelled rows; they
pass through its task as a stream.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Places that the cells are planned from: so many for each cell, between these bounds.
PER_CELL, FEWEST, MOST = 16, 10_000, 1_000_000
#: Points that are compared at once; smaller cells would save no work.
BLOCK = 256
NOBODY = np.iinfo(np.int64).min


class Cells:
    """Halves ``points`` across their widest side until at most ``size`` lie together."""

    def __init__(self, points: np.ndarray, size: float):
        nodes = []

        def grow(rows: np.ndarray) -> int:
            node = len(nodes)
            nodes.append((-1, 0.0, 0, 0))
            spread = np.ptp(rows, axis=0) if len(rows) > max(size, 1) else np.zeros(1)
            side = int(spread.argmax())
            if spread[side] > 0:
                values = np.sort(rows[:, side])
                at = values[len(values) // 2]
                if at == values[0]:
                    at = values[values > at][0]
                low = rows[:, side] < at
                nodes[node] = (side, at, grow(rows[low]), grow(rows[~low]))
            return node

        grow(points)
        self.side, self.at, self.low, self.high = map(np.array, zip(*nodes))
        self.count = int((self.side < 0).sum())

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        while (open_ := np.flatnonzero(self.side[node] >= 0)).size:
            now = node[open_]
            below = points[open_, self.side[now]] < self.at[now]
            node[open_] = np.where(below, self.low[now], self.high[now])
        return node


def squared(gaps: Iterator[np.ndarray]) -> np.ndarray:
    """Sum of squares, always in the same order, so that a box is never farther than what it holds."""
    return sum(g * g for g in gaps)


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point from a box (or from boxes, one in each row)."""
    sides = range(points.shape[1])
    return squared(np.maximum(np.maximum(low[..., s] - points[:, s], points[:, s] - high[..., s]), 0) for s in sides)


class Nearest:
    """The ``k`` nearest rows seen so far for each of ``points``; ties go to the smaller id."""

    def __init__(self, points: np.ndarray, k: int, reach: float = np.inf):
        self.points, self.k, self.reach = points, k, reach
        block = Cells(points, BLOCK).of(points)
        order = np.argsort(block, kind="stable")
        self.blocks = np.split(order, np.flatnonzero(np.diff(block[order])) + 1)
        self.far = np.full((len(points), k), np.inf)
        self.ids = np.full((len(points), k), NOBODY)
        self.labels = np.zeros((len(points), k))

    def add(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        for rows in self.blocks:
            own = self.points[rows]
            reach = min(self.far[rows].max(), self.reach)
            near = np.flatnonzero(box_distance(points, own.min(axis=0), own.max(axis=0)) <= reach)
            for start in range(0, len(near), 4096):
                some = near[start : start + 4096]
                far = squared(own[:, s, None] - points[some, s] for s in range(own.shape[1]))
                closer = (far <= self.far[rows].max(axis=1)[:, None]).any(axis=0)
                self.merge(rows, far[:, closer], ids[some[closer]], labels[some[closer]])

    def merge(self, rows: np.ndarray, far: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        far, ids, labels = (
            np.hstack([old[rows], np.broadcast_to(new, far.shape)])
            for old, new in ((self.far, far), (self.ids, ids), (self.labels, labels))
        )
        kept = np.argpartition(far, self.k - 1, axis=1)[:, : self.k]
        edge = np.take_along_axis(far, kept, 1).max(axis=1)
        tied = np.isfinite(edge) & ((far <= edge[:, None]).sum(axis=1) > self.k)
        for row in np.flatnonzero(tied):
            kept[row] = np.lexsort((ids[row], far[row]))[: self.k]
        self.far[rows], self.ids[rows], self.labels[rows] = (np.take_along_axis(x, kept, 1) for x in (far, ids, labels))

    def sums(self) -> dict[str, np.ndarray]:
        """Neighbours found, their labels' sum, the label of the last of all ``k``, and the largest id at the point itself."""
        found = np.isfinite(self.far).sum(axis=1)
        last = np.lexsort((self.ids, self.far))[:, -1:]
        return {
            "_found": found,
            "_sum": self.labels.sum(axis=1),
            "_last": np.where(found == self.k, np.take_along_axis(self.labels, last, 1)[:, 0], 0.0),
            "_here": np.where(self.far == 0, self.ids, NOBODY).max(axis=1),
        }


def coordinates(batch: pa.RecordBatch, sides: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in sides])


def search(batches: Iterator[pa.RecordBatch], sides: Sequence[str], k: int, reach: dict[int, float]) -> Iterator[tuple[int, Nearest]]:
    """The search of each cell; its rows come together, first the points (without an id), then the labelled rows."""

    def pieces() -> Iterator[tuple]:
        for batch in batches:
            cells = batch.column("_cell").to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for start, end in zip(borders, borders[1:]):
                if end > start:
                    yield int(cells[start]), batch.slice(start, end - start)

    for cell, group in groupby(pieces(), key=lambda piece: piece[0]):
        points, found = [], None
        for _, rows in group:
            at = coordinates(rows, sides)
            asks = rows.column("_id").is_null().to_numpy(zero_copy_only=False)
            points.append(at[asks])
            if not asks.all():
                found = found or Nearest(np.concatenate(points), k, reach.get(cell, np.inf))
                ids, labels = (rows.column(c).fill_null(0).to_numpy()[~asks] for c in ("_id", "_label"))
                found.add(at[~asks], ids, labels)
        yield cell, found or Nearest(np.concatenate(points), k)


def plan_cells(points: DataFrame, size: int) -> Cells:
    """Cells of about ``size`` points, planned from a sample of at most about ``MOST``.

    They are smaller if there would be too few for all cores: rows may be many at few places.
    """
    total = points.count()
    size = min(size, max(BLOCK, total / (4 * points.sparkSession.sparkContext.defaultParallelism)))
    wanted = min(max(total * PER_CELL / size, FEWEST), MOST)
    share = min(1.0, wanted / max(total, 1))
    sample = points.sample(share, seed=7) if share < 1 else points
    return Cells(sample.toPandas().to_numpy(float).reshape(-1, len(points.columns)), size * share)


def cell_column(cells: Cells, sides: Sequence[str]):
    @F.pandas_udf("long")
    def cell(*at: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.column_stack(at)))

    return cell(*sides)


def sender(sides: Sequence[str], homes: dict[str, np.ndarray]) -> Callable:
    """Sends labelled rows to every cell within whose reach they lie."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, own = coordinates(batch, sides), batch.column("_cell").to_numpy()
            for cell in np.unique(own):
                rows = np.flatnonzero(own == cell)
                low, high = at[rows].min(axis=0), at[rows].max(axis=0)
                apart = np.maximum(np.maximum(homes["low"] - high, low - homes["high"]), 0)
                for home in np.flatnonzero(squared(apart.T) <= homes["reach"]):
                    near = rows[box_distance(at[rows], homes["low"][home], homes["high"][home]) <= homes["reach"][home]]
                    if near.size:
                        sent = batch.take(pa.array(near))
                        yield sent.set_column(0, "_cell", pa.array(np.full(near.size, homes["cell"][home])))

    return send


def neighbour_mean(
    rows: DataFrame, key: str, sides: Sequence[str], label: str, k: int, count_as: str, mean_as: str, cell_size: int = 2000
) -> DataFrame:
    """``rows`` with the number and the mean label of the ``k`` labelled rows nearest to each, never itself.

    ``sides`` are the coordinates, doubles without missing values; distance is Euclidean and ties
    go to the smaller ``key``, a long that is different in every row. Rows without a label are nobody's
    neighbour. Without any neighbour the mean is missing.
    """
    sides = list(sides)
    rows = cut_lineage(rows)
    points = cut_lineage(rows.select(*sides).distinct())
    cells = plan_cells(points, cell_size)
    # One more than k, as a row may meet itself. Of the rows at one place, those after that many are nobody's neighbours.
    wanted = k + 1
    place = Window.partitionBy(*sides).orderBy(key)
    labelled = rows.filter(F.col(label).isNotNull()).withColumn("_n", F.row_number().over(place)).filter(F.col("_n") <= wanted)
    labelled = labelled.select(cell_column(cells, sides).alias("_cell"), *sides, F.col(key).cast("long").alias("_id"), F.col(label).cast("double").alias("_label"))
    asking = points.select(cell_column(cells, sides).alias("_cell"), *sides, F.lit(None).cast("long").alias("_id"), F.lit(None).cast("double").alias("_label"))
    labelled, asking = cut_lineage(labelled), cut_lineage(asking)

    # Rows are few beside the work on them, so the number of tasks follows the cells, not the bytes.
    parts = min(cells.count, max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), cells.count // 16))

    def by_cell(candidates: DataFrame) -> DataFrame:
        return asking.union(candidates).repartition(parts, "_cell").sortWithinPartitions("_cell", F.col("_id").isNotNull())

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, found in search(batches, sides, wanted, {}):
            box = [found.points.min(axis=0).tolist()], [found.points.max(axis=0).tolist()]
            yield pa.RecordBatch.from_pydict({"cell": [cell], "low": box[0], "high": box[1], "reach": [found.far.max()]})

    # One row for each cell, of which there are fewer than planning points.
    bounds = by_cell(labelled).mapInArrow(reaches, "cell long, low array<double>, high array<double>, reach double").collect()
    homes = {c: np.array([b[c] for b in bounds]) for c in ("cell", "low", "high", "reach")}
    reach = dict(zip(homes["cell"].tolist(), homes["reach"].tolist()))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in search(batches, sides, wanted, reach):
            yield pa.RecordBatch.from_pydict(dict(zip(sides, found.points.T.copy())) | found.sums())

    sent = labelled.mapInArrow(sender(sides, homes), labelled.schema)
    schema = ", ".join(f"`{s}` double" for s in sides) + ", _found long, _sum double, _last double, _here long"
    out = rows.join(by_cell(sent).mapInArrow(sums, schema), sides, "left")
    itself = F.col(label).isNotNull() & (F.col(key) <= F.col("_here"))
    others = F.when(itself, F.col("_found") - 1).otherwise(F.least("_found", F.lit(k)))
    total = F.col("_sum") - F.when(itself, F.col(label)).otherwise(F.col("_last"))
    out = out.withColumns({count_as: others.cast("int"), mean_as: F.when(others > 0, total / others)})
    return out.select(*rows.columns, count_as, mean_as)
