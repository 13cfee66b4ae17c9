"""Clustering and counting neighbours region by region, in three or four dimensions.

Space is cut into small cells whose points are all within ``eps`` of each other,
and the cells are dealt to regions with about equally many positions. A position
also visits the regions that it has neighbours in, so every region can count the
neighbours of its own positions by itself. With that known, core positions visit
again, and every region finds its clusters. Clusters that cross an edge share the
visiting cells, which join them.

Only positions are exchanged, never pairs of them: what is written grows with the
table, however dense it gets. Whole cells are judged by the boxes around their
positions, and positions are compared in blocks where the boxes leave it open.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from densityscan.functions.distance import Metric, grid_cell
from densityscan.operators.nearest import NORMS, Regions, in_regions
from densityscan.operators.points import Layout
from densityscan.operators.tiles import _groups, _spread
from densityscan.runtime import cut_lineage
from densityscan.settings import DbscanSettings

#: Positions per region, about, while there are fewer than 2**MAX_LEVELS regions.
REGION_SIZE = 4096

#: More regions than this would be visited by too many positions.
MAX_LEVELS = 9

#: Distances computed at once; their parts stay in a core's cache.
BLOCK = 1 << 15

#: Cells that need more comparisons than this are compared by themselves.
LARGE = 4096

#: Positions of either cell that are tried before two cells are compared in full.
TRIED = 4

_MARGIN = 1e-9
_NONE = np.iinfo(np.int64).max


def applies(metric: Metric, dims: int) -> bool:
    """Whether this way of clustering is made for the metric and dimension."""
    return metric.from_differences is not None and metric.linked_side is not None and 3 <= dims <= 4


def _deal(pos: DataFrame, layout: Layout, eps: float, metric: Metric) -> tuple[Regions, DataFrame]:
    """Regions of whole cells, with the boxes around their positions, and the positions with their ``region``."""
    side = metric.linked_side(eps, layout.dims)
    cells = [f"_f{i}" for i in range(layout.dims)]
    rows = pos.select(*layout.keys, *layout.coords, "pos_id", "weight", *[grid_cell(F.col(c), side).alias(f) for c, f in zip(layout.coords, cells)])
    norm = metric.name if metric.name in NORMS else "chebyshev"  # no axis differs by more than the distance
    regions, placed = in_regions(rows, cells, norm, REGION_SIZE, MAX_LEVELS)
    boxes = [f(c).alias(e + c) for f, e in ((F.min, "lo"), (F.max, "hi")) for c in layout.coords]
    regions.fit_boxes(placed.groupBy("region").agg(*boxes).toPandas())
    return regions, placed


def _visits(placed: DataFrame, layout: Layout, regions: Regions, eps: float, travels: str | None = None) -> DataFrame:
    """Every position at home (``own``) and in each other region within ``eps``; ``away`` if there is any.

    With ``travels``, a boolean column, the other positions stay at home.
    """
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            goes = np.flatnonzero(batch[travels]) if travels else np.arange(len(batch))
            row, region = regions.within(batch[layout.coords].to_numpy(float)[goes], np.full(len(goes), eps * (1 + _MARGIN)))
            row = goes[row]
            other = region != batch["region"].to_numpy()[row]
            row, region = row[other], region[other]
            yield batch.assign(own=True, away=np.isin(np.arange(len(batch)), row))
            yield batch.iloc[row].assign(region=region, own=False, away=True)

    schema = StructType(list(placed.schema.fields)).add("own", "boolean").add("away", "boolean")
    return placed.mapInPandas(visit, schema).repartition(1 << regions.levels, "region", *layout.keys)


class _Grid:
    """The rows of a region in order of their cells, and which cells lie near each other."""

    def __init__(self, rows: pd.DataFrame, layout: Layout, eps: float, metric: Metric):
        self.eps, self.distance = eps, metric.from_differences
        self.reach = math.ceil(eps / metric.linked_side(eps, layout.dims) - 1e-12)
        cell = rows[[f"_f{i}" for i in range(layout.dims)]].to_numpy(np.int64)
        order = np.lexsort(cell.T)
        self.rows, cell = rows.iloc[order], cell[order]
        self.x = self.rows[layout.coords].to_numpy(float)
        new = np.ones(len(cell), bool)
        new[1:] = (cell[1:] != cell[:-1]).any(1)
        self.of = np.cumsum(new) - 1
        self.first = np.flatnonzero(new)
        self.cell = cell[self.first]

    def near(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an ``asked`` cell and any cell, itself included, whose boxes are within eps."""
        rng = np.random.default_rng(0)
        while True:  # cells get numbers such that equal steps between cells are equal differences
            factors = rng.integers(1, _NONE, self.cell.shape[1])
            key = self.cell @ factors
            order = np.argsort(key)
            found = key[order]
            if (found[1:] != found[:-1]).all():
                break
        left, right = [], []
        steps = np.array(list(itertools.product(range(-self.reach, self.reach + 1), repeat=self.cell.shape[1])))
        for step in steps @ factors:
            wanted = key[asked] + step
            at = np.minimum(np.searchsorted(found, wanted), len(found) - 1)
            hit = found[at] == wanted
            a, b = asked[hit], order[at[hit]]
            close = self.gap(low[a], high[a], low[b], high[b]) <= self.eps * (1 + _MARGIN)
            left.append(a[close])
            right.append(b[close])
        a, b = np.concatenate(left), np.concatenate(right)
        order = np.argsort(a, kind="stable")
        return a[order], b[order]

    def gap(self, low_a, high_a, low_b, high_b) -> np.ndarray:
        return self.distance(np.maximum(0.0, np.maximum(low_b - high_a, low_a - high_b)))

    def inside(self, low_a, high_a, low_b, high_b) -> np.ndarray:
        """Whether all positions in one box are within eps of all in the other."""
        return self.distance(np.maximum(high_b - low_a, high_a - low_b)) <= self.eps * (1 - _MARGIN)

    def blocks(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Which of the positions ``left`` (rows) and ``right`` (columns) are within eps, in blocks."""
        wide = min(len(right), BLOCK // 8)
        tall = max(1, BLOCK // wide)
        dims = left.shape[1]
        for j in range(0, len(right), wide):
            columns = np.ascontiguousarray(right[j : j + wide].T)[:, None, :]
            for i in range(0, len(left), tall):
                parts = np.abs(left[i : i + tall].T[:, :, None] - columns)
                hit = self.distance(parts.reshape(dims, -1).T) <= self.eps
                yield slice(i, i + tall), slice(j, j + wide), hit.reshape(parts.shape[1:])

    def pairs(self, a: np.ndarray, b: np.ndarray, left: _Members, right: _Members) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Close positions of cells ``a`` and ``b``: number of the pair of cells, row of one, row of the other."""
        for run, k in _spread(np.zeros(len(a), np.int64), left.size[a] * right.size[b]):
            p = left.at[left.first[a[run]] + k // right.size[b[run]]]
            q = right.at[right.first[b[run]] + k % right.size[b[run]]]
            hit = self.distance(np.abs(self.x[p] - self.x[q])) <= self.eps
            yield run[hit], p[hit], q[hit]


class _Members:
    """Some rows of a grid by cell: ``at`` holds their numbers, a cell's are ``size`` from ``first`` on."""

    def __init__(self, grid: _Grid, which: np.ndarray):
        self.at = np.flatnonzero(which)
        self.size = np.bincount(grid.of[self.at], minlength=len(grid.first))
        self.first = np.cumsum(self.size) - self.size
        self.low, self.high = (np.full((len(grid.first), grid.x.shape[1]), v) for v in (np.inf, -np.inf))
        some = self.size > 0
        if some.any():
            self.low[some] = np.minimum.reduceat(grid.x[self.at], self.first[some])
            self.high[some] = np.maximum.reduceat(grid.x[self.at], self.first[some])

    def of(self, cells: np.ndarray) -> np.ndarray:
        return np.concatenate([self.at[self.first[c] : self.first[c] + self.size[c]] for c in cells])


def _by_size(a: np.ndarray, b: np.ndarray, left: _Members, right: _Members) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """Which pairs of cells (sorted by ``a``) need few comparisons, and the others as ``a`` with all its ``b``."""
    work = left.size[a] * right.size[b]
    few = np.bincount(a, work, minlength=len(left.size))[a] <= LARGE
    cells, start = np.unique(a[~few], return_index=True)
    return few, zip(cells, np.split(b[~few], start[1:]))


def _counted(rows: pd.DataFrame, layout: Layout, eps: float, metric: Metric, min_pts: int | None) -> pd.DataFrame:
    """The region's own positions with ``n_neighbors``, null in cells with ``min_pts`` points, ``is_core`` and ``rep``."""
    grid = _Grid(rows, layout, eps, metric)
    own, weight = grid.rows["own"].to_numpy(bool), grid.rows["weight"].to_numpy(np.int64)
    in_cell = np.add.reduceat(weight, grid.first)
    dense = in_cell >= (min_pts or _NONE)
    every = _Members(grid, np.ones(len(rows), bool))
    a, b = grid.near(np.flatnonzero(own[grid.first] & ~dense), every.low, every.high)
    whole = (a == b) | grid.inside(every.low[a], every.high[a], every.low[b], every.high[b])
    counts = np.bincount(a[whole], in_cell[b[whole]], minlength=len(in_cell))[grid.of]
    a, b = a[~whole], b[~whole]
    few, large = _by_size(a, b, every, every)
    for _, p, q in grid.pairs(a[few], b[few], every, every):
        counts += np.bincount(p, weight[q], minlength=len(counts))
    for cell, others in large:
        p, q = every.of([cell]), every.of(others)
        heavy = weight[q].astype(float)
        for i, j, hit in grid.blocks(grid.x[p], grid.x[q]):
            counts[p[i]] += hit @ heavy[j]
    core = dense[grid.of] | (counts >= (min_pts or 0))
    rep = np.minimum.reduceat(np.where(core, grid.rows["pos_id"].to_numpy(np.int64), _NONE), grid.first)[grid.of]
    out = grid.rows.assign(n_neighbors=pd.array(counts.astype(np.int64), "Int64"), is_core=core, rep=rep)
    out.loc[dense[grid.of], "n_neighbors"] = pd.NA
    return out[own].drop(columns=["own", "away"])


def _count(regions: Regions, placed: DataFrame, layout: Layout, eps: float, metric: Metric, min_pts: int | None) -> DataFrame:
    schema = StructType(list(placed.schema.fields)).add("n_neighbors", LongType()).add("is_core", "boolean").add("rep", LongType())
    return _visits(placed, layout, regions, eps).groupBy("region", *layout.keys).applyInPandas(
        lambda rows: _counted(rows, layout, eps, metric, min_pts), schema
    )


def neighbor_weights(positions: DataFrame, layout: Layout, eps: float, metric: Metric) -> DataFrame:
    """``pos_id, n_neighbors``: the weight within ``eps`` of every position, its own included."""
    regions, placed = _deal(positions, layout, eps, metric)
    return _count(regions, placed, layout, eps, metric, None).select("pos_id", "n_neighbors")


def _linked(grid: _Grid, core: _Members, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell linked with each cell, where ``a, b`` are the pairs that may be linked."""
    linked = grid.inside(core.low[a], core.high[a], core.low[b], core.high[b])
    group = _groups(len(grid.first), a[linked], b[linked])

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _groups(len(group), np.concatenate([np.arange(len(group)), a]), np.concatenate([group, b]))

    # most linked cells show it in a few positions
    for i, j in itertools.product(range(TRIED), repeat=2):
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        p = core.at[core.first[a] + i * core.size[a] // TRIED]
        q = core.at[core.first[b] + j * core.size[b] // TRIED]
        hit = grid.distance(np.abs(grid.x[p] - grid.x[q])) <= grid.eps
        if hit.any():
            group = join(a[hit], b[hit])
    apart = (group[a] != group[b]) & ((core.size[a] > TRIED) | (core.size[b] > TRIED))
    a, b = a[apart], b[apart]
    few = core.size[a] * core.size[b] <= LARGE
    hits = [np.unique(run) for run, _, _ in grid.pairs(a[few], b[few], core, core)]
    if hits:
        hit = np.concatenate(hits)
        group = join(a[few][hit], b[few][hit])
    for one, other in zip(a[~few], b[~few]):
        if group[one] == group[other]:
            continue
        p, q = grid.x[core.of([one])], grid.x[core.of([other])]
        p = p[grid.gap(p, p, core.low[other], core.high[other]) <= grid.eps * (1 + _MARGIN)]
        if len(p):
            q = q[grid.gap(q, q, p.min(0), p.max(0)) <= grid.eps * (1 + _MARGIN)]
        if len(p) and len(q) and any(hit.any() for _, _, hit in grid.blocks(p, q)):
            low, high = sorted((group[one], group[other]))
            group[group == high] = low
    return group


def _clusters(rows: pd.DataFrame, layout: Layout, eps: float, metric: Metric) -> pd.DataFrame:
    """Clusters within a region; see :func:`cluster_regions`."""
    grid = _Grid(rows, layout, eps, metric)
    own, is_core = grid.rows["own"].to_numpy(bool), grid.rows["is_core"].to_numpy(bool)
    every, core, loose = (_Members(grid, w) for w in (np.ones(len(rows), bool), is_core, own & ~is_core))
    rep = grid.rows["rep"].to_numpy(np.int64)[grid.first]
    home = own[grid.first]
    near = grid.near(np.flatnonzero(home), every.low, every.high)
    a, b = (end[core.size[near[1]] > 0] for end in near)
    may = (core.size[a] > 0) & np.where(home[b], a < b, rep[a] < rep[b])  # either region of a pair can link it
    group = _linked(grid, core, a[may], b[may])
    smallest = np.full(len(rep), _NONE)
    np.minimum.at(smallest, group, rep)
    root = smallest[group]

    # positions that are not core take the clusters of core positions around them
    touching = [np.zeros((2, 0), np.int64)]
    some = loose.size[a] > 0
    a, b = a[some], b[some]
    few, large = _by_size(a, b, loose, core)
    for _, p, q in grid.pairs(a[few], b[few], loose, core):
        touching.append(np.stack([p, root[grid.of[q]]]))
    for cell, others in large:
        p, q = loose.of([cell]), core.of(others)
        for i, j, hit in grid.blocks(grid.x[p], grid.x[q]):
            at, to = np.nonzero(hit)
            touching.append(np.unique(np.stack([p[i][at], root[grid.of[q[j][to]]]]), axis=1))

    out = grid.rows[[*layout.keys, *layout.coords, "pos_id", "weight", "n_neighbors", "is_core"]].copy()
    out["root"] = pd.array(root[grid.of], "Int64")
    out.loc[~is_core, "root"] = pd.NA
    near_roots = np.full(len(out), None, object)
    pairs = np.unique(np.concatenate(touching, axis=1), axis=1)
    if pairs.size:
        at, first = np.unique(pairs[0], return_index=True)
        for i, r in zip(at, np.split(pairs[1], first[1:])):
            near_roots[i] = r
    out["near"], out["own"] = near_roots, True
    # cells known to several regions join the parts of a cluster
    away = np.bincount(grid.of, is_core & grid.rows["away"].to_numpy(bool), minlength=len(rep)) > 0
    shared = np.flatnonzero(away & (rep != root))
    joints = out.iloc[core.at[core.first[shared]]].copy()
    joints["pos_id"], joints["own"] = rep[shared], False
    return pd.concat([out[own], joints], ignore_index=True)


def cluster_regions(pos: DataFrame, layout: Layout, settings: DbscanSettings) -> DataFrame:
    """Clusters of every region, in the columns of :func:`~densityscan.operators.tiles.cluster_tiles`."""
    eps, metric = settings.eps, settings.metric
    regions, placed = _deal(pos, layout, eps, metric)
    known = cut_lineage(_count(regions, placed, layout, eps, metric, settings.min_pts))
    schema = StructType([known.schema[c] for c in [*layout.keys, *layout.coords, "pos_id", "weight", "n_neighbors", "is_core"]])
    schema = schema.add("root", LongType()).add("near", ArrayType(LongType())).add("own", "boolean")
    return _visits(known, layout, regions, eps, "is_core").groupBy("region", *layout.keys).applyInPandas(
        lambda rows: _clusters(rows, layout, eps, metric), schema
    )
