"""Clustering tile by tile: every position is sent to the few tiles that need it, once.

Space is cut into small cells whose points are all within ``eps`` of each other,
and the cells into square tiles. A tile receives its own positions and those of
a margin around it, wide enough to tell for every position next to the tile
whether it is core. Each tile then finds its clusters by itself. A cluster that
crosses an edge appears in several tiles; they share the cells along the edge,
so linking each such cell with its cluster in every tile joins the parts.

Tiles with many positions are cut into smaller ones, so the work of a task does
not depend on where the points are dense. Within a tile, whole cells are judged
by the boxes around their positions, and positions are compared only where the
boxes leave it open. Cells with many positions are cut into parts with boxes of their
own, so that a position beside a dense spot is compared with few of its positions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from densityscan.functions.distance import grid_cell
from densityscan.operators.components import local_components
from densityscan.operators.points import Layout
from densityscan.runtime import cut_lineage
from densityscan.settings import DbscanSettings

#: Cells along a tile's side, as powers of two; a tile with too many positions gets the next size.
TILE_BITS = (6, 4, 2)

#: A tile with more positions than this is cut into smaller ones.
CROWDED = 100_000

#: Tiles are worked on together until they have this many positions.
BATCH = 200_000

#: Pairs of positions compared at once.
CHUNK = 2_000_000

#: Cells with fewer positions than this stay in one part.
PARTED = 64

_MARGIN = 1e-9


def cluster_tiles(pos: DataFrame, layout: Layout, settings: DbscanSettings) -> DataFrame:
    """Clusters of every tile: ``_g.., _c.., pos_id, weight, n_neighbors, is_core, root, near, own``.

    ``pos`` holds distinct positions. Rows that are ``own`` describe positions:
    ``root`` is the smallest core position of a core position's cluster in its
    tile, ``near`` the roots around any other position, and ``n_neighbors`` is
    null in cells that are all core. The other rows link ``pos_id`` with ``root``.
    """
    side = settings.metric.linked_side(settings.eps, layout.dims)
    reach = math.ceil(settings.eps / side - 1e-12)
    axes = range(layout.dims)
    tile = [f"_t{i}" for i in axes]
    cells = pos.select("*", *[grid_cell(F.col(c), side).alias(f"_f{i}") for i, c in enumerate(layout.coords)])

    def touched(i: int, bits: int):
        return F.sequence(F.shiftright(F.col(f"_f{i}") - 2 * reach, bits), F.shiftright(F.col(f"_f{i}") + 2 * reach, bits))

    dealt = cells.withColumn("_bits", F.lit(TILE_BITS[0]))
    for i in axes:
        dealt = dealt.withColumn(f"_t{i}", F.explode(touched(i, TILE_BITS[0])))
    place = [*layout.keys, "_bits", *tile]
    for bits, finer in zip(TILE_BITS, TILE_BITS[1:]):
        at = [F.shiftright(F.col(f"_f{i}"), bits).alias(f"_t{i}") for i in axes]
        crowded = cells.groupBy(*layout.keys, *at).count().where(F.col("count") > CROWDED).drop("count")
        crowded = cut_lineage(crowded.withColumns({"_bits": F.lit(bits), "_crowded": F.lit(True)}))
        if crowded.isEmpty():
            break
        dealt = dealt.join(F.broadcast(crowded), place, "left")
        for i in axes:
            parent = F.col(f"_t{i}")
            inner = F.filter(touched(i, finer), lambda t: F.shiftright(t, bits - finer) == parent)
            dealt = dealt.withColumn("_in", F.explode(F.when(F.col("_crowded"), inner).otherwise(F.array(f"_t{i}"))))
            dealt = dealt.drop(f"_t{i}").withColumnRenamed("_in", f"_t{i}")
        dealt = dealt.withColumn("_bits", F.when(F.col("_crowded"), finer).otherwise(F.col("_bits"))).drop("_crowded")
    schema = StructType([pos.schema[c] for c in [*layout.keys, *layout.coords, "pos_id", "weight"]])
    for f in schema.fields:
        f.nullable = True
    schema = schema.add("n_neighbors", LongType()).add("is_core", "boolean").add("root", LongType()).add("near", ArrayType(LongType())).add("own", "boolean")
    return dealt.repartition(*place).sortWithinPartitions(*place).mapInPandas(
        _worker(layout, settings, reach, place), schema
    )


def _worker(layout: Layout, settings: DbscanSettings, reach: int, place: list[str]) -> Callable:
    """Works on whole tiles of a partition, which is sorted by tile."""
    from_differences, eps, min_pts = settings.metric.from_differences, settings.eps, settings.min_pts

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n < BATCH:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = _changes(rows, place).nonzero()[0][-1]
            if last:
                yield _clusters(rows.iloc[:last], layout, reach, place, from_differences, eps, min_pts)
            held, n = [rows.iloc[last:]], 0 if last == 0 else len(rows) - last
        if held:
            rows = pd.concat(held, ignore_index=True)
            if len(rows):
                yield _clusters(rows, layout, reach, place, from_differences, eps, min_pts)

    return run


def _changes(rows: pd.DataFrame, place: list[str]) -> np.ndarray:
    """Whether each row begins a tile."""
    new = np.zeros(len(rows), bool)
    new[0] = True
    for c in place:
        v = rows[c].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return new


def _spread(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every member of runs ``first, first + 1, ..`` of ``size`` members: run number and member, in bounded parts."""
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
        k = size[at:to]
        run = np.repeat(np.arange(at, to), k)
        yield run, np.arange(len(run)) - np.repeat(ends[at:to] - k - done, k) + first[run]
        at = to


def _parts(key: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The part of its cell that each position is in; ``key`` is sorted.

    ``n`` positions get about ``n ** (1 / (dims + 1))`` parts along an axis. Parts
    to look at and positions in the parts at the rim of a search then grow alike.
    """
    _, first, size = np.unique(key, return_index=True, return_counts=True)
    part = np.zeros(len(key), np.int64)
    many = np.flatnonzero(size >= PARTED)
    if len(many):
        low, high = np.minimum.reduceat(x, first)[many], np.maximum.reduceat(x, first)[many]
        along = np.floor(size[many] ** (1 / (x.shape[1] + 1)) + 1e-9)
        for run, p in _spread(first[many], size[many]):
            extent = np.maximum(high[run] - low[run], np.finfo(np.float64).tiny)
            k = along[run]
            for at in np.minimum((x[p] - low[run]) / extent * k[:, None], k[:, None] - 1).astype(np.int64).T:
                part[p] = part[p] * k.astype(np.int64) + at
    return part


class _Cells:
    """Positions in order of their cell and part, with the extent of both."""

    def __init__(self, key: np.ndarray, part: np.ndarray, x: np.ndarray):
        self.key, self.first, self.size = np.unique(key, return_index=True, return_counts=True)
        self.of = np.repeat(np.arange(len(self.key)), self.size)
        self.low, self.high = np.minimum.reduceat(x, self.first), np.maximum.reduceat(x, self.first)
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1])
        self.part_first = np.flatnonzero(new)
        self.part_size = np.diff(self.part_first, append=len(key))
        self.part_low, self.part_high = np.minimum.reduceat(x, self.part_first), np.maximum.reduceat(x, self.part_first)
        self.first_part = np.searchsorted(self.part_first, self.first)
        self.parts = np.diff(self.first_part, append=len(self.part_first))

    def neighbours(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of occupied cells that lie one of ``steps`` apart."""
        left, right = [], []
        for step in steps:
            at = np.searchsorted(self.key, self.key + step)
            found = np.flatnonzero(self.key[np.minimum(at, len(self.key) - 1)] == self.key + step)
            left.append(found)
            right.append(at[found])
        return np.concatenate(left), np.concatenate(right)


def _clusters(rows: pd.DataFrame, layout: Layout, reach: int, place: list[str], from_differences, eps: float, min_pts: int) -> pd.DataFrame:
    """Clusters within each of several whole tiles; see :func:`cluster_tiles`."""
    dims = layout.dims
    tile = np.cumsum(_changes(rows, place)) - 1
    bits = rows["_bits"].to_numpy(np.int64)
    depth = np.full(len(rows), np.iinfo(np.int64).max)  # cells between a position and the tile's edge, negative outside
    key = tile.astype(np.int64)
    width = (1 << int(bits.max())) + 6 * reach + 1
    for i in range(dims):
        inside = rows[f"_f{i}"].to_numpy(np.int64) - (rows[f"_t{i}"].to_numpy(np.int64) << bits)
        depth = np.minimum(depth, np.minimum(inside, (1 << bits) - 1 - inside))
        key = key * width + inside + 2 * reach
    x = rows[layout.coords].to_numpy(np.float64)
    order = np.argsort(key, kind="stable")
    part = _parts(key[order], x[order])
    if part.any():
        inner = np.lexsort((part, key[order]))
        order, part = order[inner], part[inner]
    rows, key, depth, x = rows.iloc[order], key[order], depth[order], x[order]
    weight, ids = rows["weight"].to_numpy(np.int64), rows["pos_id"].to_numpy(np.int64)
    steps = np.array([
        sum(o * width ** (dims - 1 - i) for i, o in enumerate(off))
        for off in itertools.product(range(-reach, reach + 1), repeat=dims)
        if off > (0,) * dims
    ])
    near, sure = eps * (1 + _MARGIN), eps * (1 - _MARGIN)

    def gap(low_a, high_a, low_b, high_b):
        return from_differences(np.maximum(0.0, np.maximum(low_b - high_a, low_a - high_b)))

    def span(low_a, high_a, low_b, high_b):
        return from_differences(np.maximum(high_b - low_a, high_a - low_b))

    def around(p: np.ndarray, cells: _Cells, c: np.ndarray, points: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Weight ``w`` of the ``points`` in cell ``c`` within eps of position ``p``, for every pair ``p, c``."""
        low, high = cells.low[c], cells.high[c]
        total = np.where(span(x[p], x[p], low, high) <= sure, np.add.reduceat(w, cells.first)[c], 0)
        rest = np.flatnonzero((total == 0) & (gap(x[p], x[p], low, high) <= near))

        def add(pair: np.ndarray, more: np.ndarray) -> None:
            if len(pair):  # in ascending order
                sums = np.bincount(pair - pair[0], more).astype(np.int64)
                total[pair[0] : pair[0] + len(sums)] += sums

        def compare(pair: np.ndarray, part: np.ndarray) -> None:
            for run, q in _spread(cells.part_first[part], cells.part_size[part]):
                hit = from_differences(np.abs(x[p[pair[run]]] - points[q])) <= eps
                add(pair[run[hit]], w[q[hit]])

        whole = cells.parts[c[rest]] == 1
        compare(rest[whole], cells.first_part[c[rest[whole]]])
        rest = rest[~whole]
        if len(rest):
            in_part = np.add.reduceat(w, cells.part_first)
            for run, part in _spread(cells.first_part[c[rest]], cells.parts[c[rest]]):
                pair = rest[run]
                at, low, high = x[p[pair]], cells.part_low[part], cells.part_high[part]
                inside = span(at, at, low, high) <= sure
                add(pair[inside], in_part[part[inside]])
                rim = ~inside & (gap(at, at, low, high) <= near)
                compare(pair[rim], part[rim])
        return total

    # positions in cells with fewer than min_pts points are counted
    cells = _Cells(key, part, x)
    in_cell = np.add.reduceat(weight, cells.first)
    dense = in_cell >= min_pts
    a, b = cells.neighbours(steps)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    asked = ~dense & (depth[cells.first] >= -reach)
    keep = asked[a] & (gap(cells.low[a], cells.high[a], cells.low[b], cells.high[b]) <= near)
    a, b = a[keep], b[keep]
    counts = in_cell[cells.of]
    for run, p in _spread(cells.first[a], cells.size[a]):
        np.add.at(counts, p, around(p, cells, b[run], x, weight))
    core = (dense | asked)[cells.of] & (counts >= min_pts) & (depth >= -reach)

    # core positions of one cell are linked; so are cells with a close pair
    root = np.full(len(ids), -1)
    links = np.zeros(0, np.int64)
    touching: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
    if core.any():
        cx, cid = x[core], ids[core]
        cc = _Cells(key[core], part[core], cx)
        rep = np.minimum.reduceat(cid, cc.first)
        edge = depth[core][cc.first]
        a, b = cc.neighbours(steps)
        keep = ((edge[a] >= 0) | (edge[b] >= 0)) & (gap(cc.low[a], cc.high[a], cc.low[b], cc.high[b]) <= near)
        a, b = a[keep], b[keep]
        linked = (span(cc.low[a], cc.high[a], cc.low[b], cc.high[b]) <= sure) | (
            from_differences(np.abs(cx[cc.first[a]] - cx[cc.first[b]])) <= eps
        )
        group = _groups(len(rep), a[linked], b[linked])
        apart = ~linked & (group[a] != group[b])
        a, b = a[apart], b[apart]

        def nearest(cell: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """The position of each ``cell`` that is nearest to a box."""
            best = np.zeros(len(cell), np.int64)
            for run, p in _spread(cc.first[cell], cc.size[cell]):
                far = gap(cx[p], cx[p], low[run], high[run])
                least = np.minimum.reduceat(far, np.flatnonzero(np.diff(run, prepend=-1)))
                hit = far == least[run - run[0]]
                best[run[hit]] = p[hit]
            return best

        # most of the others have a close pair where they face each other
        if len(a):
            right = cx[nearest(b, cc.low[a], cc.high[a])]
            left = cx[nearest(a, right, right)]
            right = cx[nearest(b, left, left)]
            linked = from_differences(np.abs(left - right)) <= eps
            group = _groups(len(rep), np.concatenate([np.arange(len(rep)), a[linked]]), np.concatenate([group, b[linked]]))
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
        found = np.zeros(len(a), bool)
        core_at = np.flatnonzero(core)
        for run, p in _spread(cc.first[a], cc.size[a]):
            close = gap(cx[p], cx[p], cc.low[b[run]], cc.high[b[run]]) <= near
            run, p = run[close], p[close]
            found[run[around(core_at[p], cc, b[run], cx, np.ones(len(cx), np.int64)) > 0]] = True
        group = _groups(len(rep), np.concatenate([np.arange(len(rep)), a[found]]), np.concatenate([group, b[found]]))
        smallest = np.full(len(rep), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, rep)
        cell_root = smallest[group]
        root[core] = cell_root[cc.of]
        shared = np.flatnonzero((edge < reach) & (rep != cell_root))
        links = core_at[cc.first[shared]]

        # other positions take the clusters of core positions around them
        loose = np.flatnonzero(~core & (depth >= 0))
        for step in [0, *steps, *-steps]:
            at = np.minimum(np.searchsorted(cc.key, key[loose] + step), len(cc.key) - 1)
            hit = cc.key[at] == key[loose] + step
            p, c = loose[hit], at[hit]
            hit = around(p, cc, c, cx, np.ones(len(cx), np.int64)) > 0
            touching.append(np.stack([p[hit], cell_root[c[hit]]]))

    own = depth >= 0
    out = rows[[*layout.keys, *layout.coords, "pos_id", "weight"]].copy()
    out["n_neighbors"] = pd.array(np.where(dense[cells.of], 0, counts), "Int64")
    out.loc[dense[cells.of], "n_neighbors"] = pd.NA
    out["is_core"], out["root"] = core, pd.array(root, "Int64")
    out.loc[~core, "root"] = pd.NA
    p, roots = np.concatenate(touching, axis=1)
    near_roots = np.full(len(out), None, object)
    if len(p):
        pairs = np.unique(np.stack([p, roots]), axis=1)
        at, first = np.unique(pairs[0], return_index=True)
        for i, r in zip(at, np.split(pairs[1], first[1:])):
            near_roots[i] = r
    out["near"], out["own"] = near_roots, True
    if not len(links):
        return out[own]
    joints = out.iloc[links].copy()
    joints["pos_id"], joints["own"] = rep[shared], False
    return pd.concat([out[own], joints], ignore_index=True)


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node linked with each of ``n`` nodes, itself included."""
    group = np.arange(n)
    if len(a):
        found = local_components(pd.DataFrame({"a": a, "b": b}))
        group[found["node"]] = found["root"]
    return group
