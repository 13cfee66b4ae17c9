"""Distance joins on a grid, and the neighbour statistics built on them.

A bare ``distance <= eps`` predicate plans as a nested-loop join. Here each
position gets integer cell keys (see :class:`~densityscan.functions.distance.Metric`),
one side is copied to the adjacent cells, and Spark runs an ordinary equi-join
on the cell keys followed by the exact distance filter. For a self-join only
the "upper half" of the adjacent cells is used (the first non-zero offset is
positive), so each unordered pair of positions meets exactly once and the
copied side grows 5x in two dimensions instead of 9x.

Skew: coincident points are collapsed into weighted positions first
(:func:`~densityscan.operators.points.collapse_positions`), so the hottest
spot of the data is one row. A cell that still holds many distinct positions
is a skewed join key, which adaptive query execution splits across tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densityscan.functions.distance import Metric, get_metric
from densityscan.operators import pivots
from densityscan.operators.points import Layout, collapse_positions, normalize

# The grid uses at most this many axes; more would copy rows 3**k times.
MAX_GRID_AXES = 3

# Beyond this many dimensions pivots prune better than cells.
MANY_DIMS = 8


def half_offsets(k: int) -> list[tuple[int, ...]]:
    """Offsets of the zero cell and of the adjacent cells whose first non-zero step is +1."""
    out = []
    for off in itertools.product((-1, 0, 1), repeat=k):
        nz = [o for o in off if o != 0]
        if not nz or nz[0] == 1:
            out.append(off)
    return out


def full_offsets(k: int) -> list[tuple[int, ...]]:
    return list(itertools.product((-1, 0, 1), repeat=k))


def choose_grid_axes(
    positions: DataFrame, layout: Layout, eps: float, max_axes: int = MAX_GRID_AXES
) -> list[int]:
    """The axes to grid on: all of them in low dimensions, else the widest spread ones."""
    if layout.dims <= max_axes:
        return list(range(layout.dims))
    aggs = []
    for c in layout.coords:
        aggs.append((F.max(c) - F.min(c)).alias(c))
    row = positions.agg(*aggs).first()
    spreads = [(-(row[c] or 0.0), i) for i, c in enumerate(layout.coords)]
    return sorted(i for _, i in sorted(spreads)[:max_axes])


def _with_cells(df: DataFrame, layout: Layout, metric: Metric, eps: float, axes: Sequence[int]):
    """Add cell key columns; returns the frame and, per axis, its key names (last one offsettable)."""
    names: list[list[str]] = []
    cols = []
    for i in axes:
        keys = metric.cell_keys(F.col(layout.coords[i]), eps)
        axis_names = [f"_k{i}_{j}" for j in range(len(keys))]
        names.append(axis_names)
        cols += [k.alias(n) for k, n in zip(keys, axis_names)]
    return df.select("*", *cols), names


def _shift_to_neighbours(df: DataFrame, names: list[list[str]], offsets: list[tuple[int, ...]]) -> DataFrame:
    """Copy each row to the given neighbouring cells (the last key of each axis shifts)."""
    offs = F.array(
        *[F.struct(*[F.lit(o).alias(f"o{a}") for a, o in enumerate(off)]) for off in offsets]
    )
    ex = df.select("*", F.explode(offs).alias("_off"))
    shifted = {
        axis_names[-1]: F.col(axis_names[-1]) + F.col(f"_off.o{a}")
        for a, axis_names in enumerate(names)
    }
    same = F.lit(True)
    for a in range(len(names)):
        same = same & (F.col(f"_off.o{a}") == 0)
    return ex.withColumns(shifted).withColumn("_same_cell", same).drop("_off")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _grid_pairs(positions: DataFrame, layout: Layout, eps: float, metric: Metric) -> DataFrame:
    """Pairs of positions in the same or adjacent cells, each once."""
    axes = choose_grid_axes(positions, layout, eps)
    base = positions.select(*layout.keys, *layout.coords, "pos_id", "weight")
    celled, names = _with_cells(base, layout, metric, eps, axes)
    left = _prefixed(celled, "l")
    right = _prefixed(_shift_to_neighbours(celled, names, half_offsets(len(axes))), "r")
    keys = [k for axis_names in names for k in axis_names]
    cond = [F.col("l" + g) == F.col("r" + g) for g in layout.keys]
    cond += [F.col("l" + k) == F.col("r" + k) for k in keys]
    return left.join(right, on=cond, how="inner").where(~F.col("r_same_cell") | (F.col("lpos_id") < F.col("rpos_id")))


def position_pairs(
    positions: DataFrame,
    layout: Layout,
    eps: float,
    metric: str | Metric = "euclidean",
) -> DataFrame:
    """Every unordered pair of distinct positions within ``eps`` (inclusive).

    Input: ``_g.., _c.., pos_id, weight``. Output:
    ``_g.., a, b, wa, wb, distance`` with ``a < b`` (position ids), one row per pair.
    """
    metric = get_metric(metric)
    dist = metric.distance(layout.cols("l"), layout.cols("r"))
    if layout.dims > MANY_DIMS and pivots.applies(metric):
        joined = pivots.candidate_pairs(positions, layout, eps, metric.name).where(dist <= F.lit(eps))
    else:
        joined = _grid_pairs(positions, layout, eps, metric).where(dist <= F.lit(eps))
    a_first = F.col("lpos_id") < F.col("rpos_id")
    return joined.select(
        *[F.col("l" + g).alias(g) for g in layout.keys],
        F.least("lpos_id", "rpos_id").alias("a"),
        F.greatest("lpos_id", "rpos_id").alias("b"),
        F.when(a_first, F.col("lweight")).otherwise(F.col("rweight")).alias("wa"),
        F.when(a_first, F.col("rweight")).otherwise(F.col("lweight")).alias("wb"),
        dist.alias("distance"),
    )


def position_counts(positions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Neighbours of every position, itself and its coincident points included.

    ``n = weight + sum of the weights of the positions it pairs with``; a union
    and one combinable aggregate, no join.
    """
    parts = positions.select("pos_id", F.col("weight").alias("w"))
    parts = parts.unionByName(pairs.select(F.col("a").alias("pos_id"), F.col("wb").alias("w")))
    parts = parts.unionByName(pairs.select(F.col("b").alias("pos_id"), F.col("wa").alias("w")))
    return parts.groupBy("pos_id").agg(F.sum("w").alias("n_neighbors"))


def neighbor_pairs(
    points: DataFrame,
    coords: str | Sequence[str] = ("lat", "lon"),
    eps: float = 1e-4,
    metric: str | Metric = "euclidean",
    dims: int | None = None,
    id_col: str = "point_id",
) -> DataFrame:
    """Every unordered pair of distinct points within ``eps``: ``id_a < id_b, distance``.

    The pairs are the output here, so coincident points must be expanded into
    their pairs; the join itself still runs on collapsed positions.
    """
    from densityscan.settings import validate_eps

    validate_eps(eps)
    norm, layout = normalize(points, coords, dims, id_col=id_col)
    pos = collapse_positions(norm, layout)
    pairs = position_pairs(pos, layout, eps, metric)
    members = norm.join(pos.select(*layout.coords, "pos_id"), on=layout.coords).select(
        "pos_id", "point_id"
    )
    ma = members.select(F.col("pos_id").alias("a"), F.col("point_id").alias("id1"))
    mb = members.select(F.col("pos_id").alias("b"), F.col("point_id").alias("id2"))
    across = pairs.join(ma, "a").join(mb, "b").select(
        F.least("id1", "id2").alias("id_a"), F.greatest("id1", "id2").alias("id_b"), "distance"
    )
    inside = ma.join(
        ma.select(F.col("a"), F.col("id1").alias("id2")), "a"
    ).where(F.col("id1") < F.col("id2"))
    inside = inside.select(F.col("id1").alias("id_a"), F.col("id2").alias("id_b"), F.lit(0.0).alias("distance"))
    return across.unionByName(inside)


def probe_join(
    probes: DataFrame,
    probe_layout: Layout,
    positions: DataFrame,
    layout: Layout,
    eps: float,
    metric: str | Metric = "euclidean",
) -> DataFrame:
    """Pairs (probe, position) within ``eps``: probes are copied to all adjacent cells.

    ``probes`` holds ``probe_id, _c..``; ``positions`` holds ``_c.., pos_id`` and
    any payload. The probe side is the one copied 3**k times because it is
    usually the small one; the model side is shuffled once by cell.
    """
    metric = get_metric(metric)
    axes = list(range(min(layout.dims, MAX_GRID_AXES))) if layout.dims <= MAX_GRID_AXES else choose_grid_axes(positions, layout, eps)
    pcell, names = _with_cells(probes, probe_layout, metric, eps, axes)
    mcell, _ = _with_cells(positions, layout, metric, eps, axes)
    left = _prefixed(_shift_to_neighbours(pcell, names, full_offsets(len(axes))), "l")
    right = _prefixed(mcell, "r")
    keys = [k for axis_names in names for k in axis_names]
    cond = [F.col("l" + k) == F.col("r" + k) for k in keys]
    dist = metric.distance(probe_layout.cols("l"), layout.cols("r"))
    joined = left.join(right, on=cond, how="inner").where(dist <= F.lit(eps))
    payload = [c for c in positions.columns if c not in layout.coords]
    return joined.select(
        F.col("lprobe_id").alias("probe_id"),
        *[F.col("r" + c).alias(c) for c in payload],
        dist.alias("distance"),
    )


def radius_search(
    probes: DataFrame,
    points: DataFrame,
    eps: float,
    coords: Sequence[str] = ("lat", "lon"),
    metric: str | Metric = "euclidean",
) -> DataFrame:
    """For every probe, every point within ``eps``: ``probe_id, point_id, distance``.

    Probes with a null coordinate match nothing.
    """
    from densityscan.settings import validate_eps

    validate_eps(eps)
    pnorm, play = normalize(probes, coords, id_col="probe_id")
    pnorm = pnorm.withColumnRenamed("point_id", "probe_id").dropna(subset=play.coords)
    norm, layout = normalize(points, coords)
    return probe_join(pnorm, play, norm, layout, eps, metric).select(
        "probe_id", "point_id", "distance"
    )


def pair_count(
    points: DataFrame,
    coords: str | Sequence[str] = ("lat", "lon"),
    eps: float = 1e-4,
    metric: str | Metric = "euclidean",
    dims: int | None = None,
) -> DataFrame:
    """One row ``n_pairs``: unordered pairs of distinct points within ``eps``.

    Counted from weighted positions (``w_a * w_b`` per position pair plus
    ``w * (w - 1) / 2`` inside each position), so no point pair is materialized.
    """
    from densityscan.settings import validate_eps

    validate_eps(eps)
    norm, layout = normalize(points, coords, dims)
    pos = collapse_positions(norm, layout)
    pairs = position_pairs(pos, layout, eps, metric)
    across = pairs.select((F.col("wa") * F.col("wb")).alias("n"))
    inside = pos.select((F.col("weight") * (F.col("weight") - 1) / 2).cast("long").alias("n"))
    return across.unionByName(inside).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_pairs"))
