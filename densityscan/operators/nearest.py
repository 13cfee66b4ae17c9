"""Exact nearest neighbours with two exchanges of the positions.

Space is cut into regions that hold about equally many positions, by a k-d tree
fitted on a bounded sample. Every region finds the nearest neighbours within
itself. A position whose best distance reaches the box around another region's
positions is then sent there too, once, and the better candidates win. Most
positions stay at home, however unevenly they are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densityscan.operators.points import Layout
from densityscan.runtime import cut_lineage

#: Positions per region, about, as long as MAX_LEVELS allows it.
REGION_SIZE = 2048

#: The tree has at most 2**MAX_LEVELS regions, each with SAMPLE_PER_REGION sampled positions.
MAX_LEVELS = 16
SAMPLE_PER_REGION = 16

#: Visitors that one task compares with a region at once.
VISITORS = 50_000

#: Distances from the absolute differences along each axis.
NORMS = {
    "euclidean": lambda parts: np.sqrt(sum(p * p for p in parts)),
    "manhattan": sum,
    "chebyshev": lambda parts: np.maximum.reduce(list(parts)),
}

_FOUND = "pos_id long, other long, w long, distance double"


class Regions:
    """A balanced k-d tree: which region a position is in, and which ones lie within a distance."""

    def __init__(self, sample: np.ndarray, levels: int, norm: str):
        self.levels, self.norm = levels, norm
        self.axis = np.zeros(2**levels, np.int64)
        self.cut = np.full(2**levels, np.inf)
        nodes = {1: sample}
        for node in range(1, 2**levels):
            part = nodes.pop(node)
            if len(part):
                self.axis[node] = axis = np.argmax(part.max(0) / 2 - part.min(0) / 2)
                self.cut[node] = cut = np.median(part[:, axis])
                left = part[:, axis] < cut
                nodes[2 * node], nodes[2 * node + 1] = part[left], part[~left]
            else:
                nodes[2 * node] = nodes[2 * node + 1] = part

    def of(self, at: np.ndarray) -> np.ndarray:
        node = np.ones(len(at), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (at[np.arange(len(at)), self.axis[node]] >= self.cut[node])
        return node

    def fit_boxes(self, boxes: pd.DataFrame) -> None:
        """Boxes of all nodes from those of the occupied regions (``region``, then lower and upper edges)."""
        values = boxes.drop(columns="region").to_numpy(float)
        dims = values.shape[1] // 2
        self.low, self.high = np.full((2 ** (self.levels + 1), dims), np.inf), np.full((2 ** (self.levels + 1), dims), -np.inf)
        self.low[boxes["region"]], self.high[boxes["region"]] = values[:, :dims], values[:, dims:]
        for node in range(2**self.levels - 1, 0, -1):
            self.low[node] = np.minimum(self.low[2 * node], self.low[2 * node + 1])
            self.high[node] = np.maximum(self.high[2 * node], self.high[2 * node + 1])

    def border(self, at: np.ndarray) -> np.ndarray:
        """A distance that everything outside a position's region keeps from it."""
        node, gap = np.ones(len(at), np.int64), np.full(len(at), np.inf)
        for _ in range(self.levels):
            side = at[np.arange(len(at)), self.axis[node]] - self.cut[node]
            gap, node = np.minimum(gap, np.abs(side)), 2 * node + (side >= 0)
        return gap

    def fit_labels(self, region: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Which nodes hold positions of one label only, from the smallest and largest label of every region."""
        least, most = np.full(2 ** (self.levels + 1), np.iinfo(np.int64).max), np.full(2 ** (self.levels + 1), -1)
        least[region], most[region] = low, high
        for node in range(2**self.levels - 1, 0, -1):
            least[node], most[node] = min(least[2 * node], least[2 * node + 1]), max(most[2 * node], most[2 * node + 1])
        self.only = np.where(least == most, least, -1)

    def within(self, at: np.ndarray, distance: np.ndarray, label: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``row, region`` of all occupied regions that a row reaches; with ``label``, those that hold another label."""
        rows, node = np.arange(len(at)), np.ones(len(at), np.int64)
        for level in range(self.levels + 1):
            gap = np.maximum(0, np.maximum(self.low[node] - at[rows], at[rows] - self.high[node]))
            near = (self.low[node, 0] <= self.high[node, 0]) & (NORMS[self.norm](gap.T) <= distance[rows] * (1 + 1e-12))
            if label is not None:
                near &= self.only[node] != label[rows]
            rows, node = rows[near], node[near]
            if level < self.levels:
                rows, node = np.repeat(rows, 2), (2 * node[:, None] + [0, 1]).ravel()
        return rows, node


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, coords: list[str], k: int, norm: str) -> pd.DataFrame:
    """The ``k`` nearest of ``points`` to each query, itself left out; of equally near ones the smallest id."""
    points = points.sort_values("pos_id")
    ids, weights = points["pos_id"].to_numpy(), points["weight"].to_numpy()
    at = [points[c].to_numpy(float) for c in coords]
    out, step = [], max(1, 2**21 // len(ids))
    with np.errstate(over="ignore"):
        for start in range(0, len(queries), step):
            some = queries.iloc[start : start + step]
            own = some["pos_id"].to_numpy()
            distance = NORMS[norm](np.abs(some[c].to_numpy(float)[:, None] - p) for c, p in zip(coords, at))
            spot = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            here = np.flatnonzero(ids[spot] == own)
            distance[here, spot[here]] = np.inf
            best = (
                distance.argmin(1)[:, None]
                if k == 1
                else np.argpartition(distance, min(k, len(ids)) - 1, axis=1)[:, :k]
            )
            found = pd.DataFrame({
                "pos_id": np.repeat(own, best.shape[1]), "other": ids[best].ravel(), "w": weights[best].ravel(),
                "distance": np.take_along_axis(distance, best, 1).ravel(),
            })
            out.append(found[found["pos_id"] != found["other"]])
    return pd.concat(out)


def in_regions(
    rows: DataFrame, coords: list[str], norm: str, size: int = REGION_SIZE, max_levels: int = MAX_LEVELS
) -> tuple[Regions, DataFrame]:
    """Balanced regions for ``rows`` (with a ``pos_id``), and the rows with their ``region`` in front.

    A region has about ``size`` rows, and more if there would be over ``2**max_levels`` regions.
    """
    n = rows.count()
    levels = min(max_levels, max(0, int(np.ceil(np.log2(max(n, 1) / size)))))
    step = max(1, n // (SAMPLE_PER_REGION << levels))
    sample = rows.where(F.pmod(F.xxhash64("pos_id"), F.lit(step)) == 0).select(coords).toPandas() if levels else pd.DataFrame()
    regions = Regions(sample.to_numpy(float), levels, norm)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(region=regions.of(batch[coords].to_numpy(float)))[["region", *batch.columns]]

    schema = rows.select(F.lit(0).cast("long").alias("region"), "*").schema
    placed = cut_lineage(rows.mapInPandas(place, schema))
    boxes = placed.groupBy("region").agg(*[F.min(c).alias("lo" + c) for c in coords], *[F.max(c).alias("hi" + c) for c in coords])
    regions.fit_boxes(boxes.toPandas())
    return regions, placed


def nearest_positions(positions: DataFrame, layout: Layout, k: int, norm: str) -> DataFrame:
    """``pos_id, other, w, distance``: for every position, candidates that include its ``k`` nearest others.

    ``positions`` has distinct ``_c..``, ``pos_id`` and ``weight``. ``norm`` is a key of :data:`NORMS`.
    """
    coords = layout.coords
    rows = positions.select("pos_id", "weight", *coords)
    regions, placed = in_regions(rows, coords, norm)

    def at_home(group: pd.DataFrame) -> pd.DataFrame:
        return _nearest(group, group, coords, k, norm)

    home = cut_lineage(placed.groupBy("region").applyInPandas(at_home, _FOUND))
    # the distance that certainly holds k others; a region with fewer positions gives no bound
    reach = home.groupBy("pos_id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = batch["reach"].fillna(np.inf).to_numpy(float)
            row, region = regions.within(batch[coords].to_numpy(float), far)
            away = region != batch["region"].to_numpy()[row]
            yield batch.iloc[row[away]].drop(columns="reach").assign(region=region[away])

    away = cut_lineage(placed.join(reach, "pos_id", "left").select("region", "pos_id", "weight", *coords, "reach").mapInPandas(visits, placed.schema))
    # a region with many visitors is compared with them in several tasks
    shares = away.groupBy("region").agg(F.ceil(F.count("*") / VISITORS).alias("shares"))
    hosts = placed.join(shares, "region").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    guests = away.join(shares, "region").withColumn("share", F.pmod(F.xxhash64("pos_id"), "shares")).drop("shares")

    def visit(host: pd.DataFrame, guest: pd.DataFrame) -> pd.DataFrame:
        return _nearest(guest, host, coords, k, norm) if len(guest) and len(host) else pd.DataFrame(columns=["pos_id", "other", "w", "distance"])

    keys = ["region", "share"]
    return home.unionByName(hosts.groupBy(keys).cogroup(guests.groupBy(keys)).applyInPandas(visit, _FOUND))
