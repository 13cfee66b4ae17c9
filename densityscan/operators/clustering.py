"""Deterministic density clustering (DBSCAN) as a handful of Spark joins.

Semantics:

* two points are neighbours when their distance is ``<= eps``;
* a point is *core* when it has at least ``min_pts`` neighbours, itself and
  coincident points included;
* clusters are the connected components of core points linked within
  ``eps``; ``cluster_id = 1 + the smallest core point_id`` of the component,
  so ids never depend on partitioning or row order, and 0 stays free for noise;
* a non-core point within ``eps`` of core points is a *border* point and takes
  the smallest cluster id among them (or 0 with ``border_as_noise``); only
  core-to-core links merge clusters;
* everything else is noise, cluster 0.

Three plans give the same labels. In up to four dimensions, tiles or regions are clustered
one by one and joined. In up to six, small cells whose points are all neighbours
of each other are treated as one, so dense spots cost no pairs. With metrics or dimensions
that have no such cells, one grid self-join lists all pairs within ``eps``. Each
collapses coincident points into weighted positions first, finds connected
components over core links and the smallest cluster near each border point, and
joins the labels back to the points. Clustering within groups (``by``) adds the group columns
to every key, so each group is clustered on its own in the same jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.functions.distance import grid_cell
from densityscan.operators import regions
from densityscan.operators.cells import CellTree, NearCells, applies, both_ways, neighbor_weights
from densityscan.operators.components import connected_components, tiled_components
from densityscan.operators.neighbors import position_counts, position_pairs
from densityscan.operators.points import Layout, collapse_positions, coordinate_columns
from densityscan.operators.tiles import cluster_tiles
from densityscan.runtime import cut_lineage, persist
from densityscan.settings import DbscanSettings


@dataclass
class PositionLabels:
    """Per-position clustering state; ``attach`` turns it into per-point rows."""

    points: DataFrame
    layout: Layout
    labels: DataFrame  # _g.., _c.., pos_id, weight, n_neighbors, is_core, is_border, cluster_id

    def attach(self) -> DataFrame:
        keys = [*self.layout.keys, *self.layout.coords]
        out = self.points.join(self.labels.drop("pos_id", "weight"), on=keys, how="inner")
        return out.drop(*keys)


def _with_internal(points: DataFrame, coords, dims, by) -> tuple[DataFrame, Layout]:
    cols = coordinate_columns(coords, dims)
    layout = Layout(len(cols), len(by))
    out = points.select(
        "*",
        *[F.col(g).alias(k) for g, k in zip(by, layout.keys)],
        *[c.alias(n) for c, n in zip(cols, layout.coords)],
    )
    return out, layout


# Fine cells per tile for the local connected-components pass: a tile holds at
# most this many representatives (one per fine cell), whatever the data size.
TILE_NODES = 4096


def _cell_representatives(
    pos: DataFrame, core_pos: DataFrame, layout: Layout, settings: DbscanSettings
) -> tuple[DataFrame, list[str]]:
    """``pos_id, rep`` (+ tile keys) for core positions: the smallest core position in the same small cell.

    Cells are small enough that all their points are within eps of each other
    (side ``eps / sqrt(d)`` for Euclidean distance), so their core points are
    linked directly. Replacing each by one representative before connected
    components is exact and removes the quadratic number of links inside
    dense spots from the iterative part. Cells are grouped into tiles of at
    most ``TILE_NODES`` cells, which bounds the work of the per-tile pass.
    Returns the frame and the names of its tile key columns (none when the
    metric has no such cells or the dimension is high).
    """
    side_of = settings.metric.linked_side
    core = pos.join(core_pos, "pos_id").select("pos_id", *layout.keys, *layout.coords)
    # cells per tile axis so that a tile has at most TILE_NODES cells
    per_axis = int(math.floor(TILE_NODES ** (1.0 / layout.dims) + 1e-9))
    if side_of is None or per_axis < 2:
        return core.select("pos_id", F.col("pos_id").alias("rep")), []
    side = side_of(settings.eps, layout.dims)
    cells = [grid_cell(F.col(c), side).alias(f"_f{i}") for i, c in enumerate(layout.coords)]
    keyed = core.select("pos_id", *layout.keys, *cells)
    fkeys = [*layout.keys, *[f"_f{i}" for i in range(layout.dims)]]
    rep = keyed.groupBy(*fkeys).agg(F.min("pos_id").alias("rep"))
    tiles = [F.floor(F.col(f"_f{i}") / F.lit(per_axis)).alias(f"_t{i}") for i in range(layout.dims)]
    out = keyed.join(rep, fkeys).select("pos_id", "rep", *layout.keys, *tiles)
    return out, [*layout.keys, *[f"_t{i}" for i in range(layout.dims)]]


def label_positions(
    points: DataFrame,
    coords: str | Sequence[str],
    settings: DbscanSettings,
    dims: int | None = None,
    by: Sequence[str] = (),
) -> PositionLabels:
    """Run the clustering and keep the result per distinct position."""
    internal, layout = _with_internal(points, coords, dims, by)
    pos = persist(collapse_positions(internal.select("point_id", *layout.keys, *layout.coords), layout))
    pairs = persist(position_pairs(pos, layout, settings.eps, settings.metric))
    counts = position_counts(pos, pairs)
    mp = settings.min_pts
    core_pos = counts.where(F.col("n_neighbors") >= mp).select("pos_id")
    reps, tile_keys = _cell_representatives(pos, core_pos, layout, settings)
    rep_cols = ["rep", *tile_keys]
    # per-position facts, written once: later plans start from here
    info = cut_lineage(
        pos.join(counts, "pos_id")
        .join(reps.select("pos_id", *[c for c in rep_cols if c not in layout.keys]), "pos_id", "left")
        .withColumn("is_core", F.col("n_neighbors") >= mp)
    )
    na = info.select(
        F.col("pos_id").alias("a"),
        F.col("is_core").alias("core_a"),
        *[F.col(c).alias(f"{c}_a") for c in rep_cols],
    )
    nb = na.select(
        F.col("a").alias("b"),
        F.col("core_a").alias("core_b"),
        *[F.col(f"{c}_a").alias(f"{c}_b") for c in rep_cols],
    )
    # pairs with both ends' facts; read twice (core links, border links)
    flagged = cut_lineage(pairs.select("a", "b").join(na, "a").join(nb, "b"))
    pairs.unpersist()
    pos.unpersist()
    rep_links = flagged.where(
        F.col("core_a") & F.col("core_b") & (F.col("rep_a") != F.col("rep_b"))
    ).select(
        F.col("rep_a").alias("a"),
        F.col("rep_b").alias("b"),
        *[F.col(f"{k}_{s}") for k in tile_keys for s in ("a", "b")],
    )
    if tile_keys:
        rep_roots = tiled_components(rep_links, tile_keys)
    else:
        rep_roots = connected_components(rep_links, "a", "b")
    core = info.where("is_core").select("pos_id", "rep").join(
        rep_roots.select(F.col("node").alias("rep"), "root"), "rep", "left"
    ).select("pos_id", (F.coalesce("root", "rep") + 1).alias("core_cluster"))
    # border links: (non-core position, core position)
    to_core = flagged.where(F.col("core_a") != F.col("core_b")).select(
        F.when(F.col("core_a"), F.col("b")).otherwise(F.col("a")).alias("pos_id"),
        F.when(F.col("core_a"), F.col("a")).otherwise(F.col("b")).alias("core_id"),
    )
    border = to_core.join(
        core.select(F.col("pos_id").alias("core_id"), "core_cluster"), "core_id"
    ).groupBy("pos_id").agg(F.min("core_cluster").alias("border_cluster"))
    labels = info.join(core, "pos_id", "left").join(border, "pos_id", "left")
    return PositionLabels(internal, layout, _final_labels(labels, layout, settings))


def cluster_parts(pos: DataFrame, layout: Layout, settings: DbscanSettings) -> DataFrame:
    """Clusters of every tile (see :func:`~densityscan.operators.tiles.cluster_tiles`) or, in more than two dimensions, region."""
    return (cluster_tiles if layout.dims <= 2 else regions.cluster_regions)(pos, layout, settings)


def label_positions_tiled(
    points: DataFrame,
    coords: str | Sequence[str],
    settings: DbscanSettings,
    dims: int | None = None,
    by: Sequence[str] = (),
) -> PositionLabels:
    """Labels in up to four dimensions: clusters of tiles or regions, joined where they cross an edge.

    Positions are sent to their tiles (see :mod:`~densityscan.operators.tiles`) or, in more than
    two dimensions, regions (see :mod:`~densityscan.operators.regions`);
    only links between these take part in the search for connected components.
    ``n_neighbors`` is left null for positions in cells that are all core.
    """
    internal, layout = _with_internal(points, coords, dims, by)
    places = [*layout.keys, *layout.coords]
    pos = persist(collapse_positions(internal.select("point_id", *places).dropna(subset=places), layout))
    found = cut_lineage(cluster_parts(pos, layout, settings))
    pos.unpersist()
    joints = found.where("NOT own").select(F.col("pos_id").alias("a"), F.col("root").alias("b"))
    whole = connected_components(joints, "a", "b").select(F.col("node").alias("root"), F.col("root").alias("whole"))
    cluster = F.coalesce("whole", "root") + 1
    facts = [*places, "pos_id", "weight", "n_neighbors", "is_core"]
    own = found.where("own")
    core = own.where("is_core").join(whole, "root", "left").select(*facts, cluster.alias("core_cluster"))
    border = own.where("near IS NOT NULL").select(*facts, F.explode("near").alias("root")).join(whole, "root", "left")
    border = border.groupBy(*facts).agg(F.min(cluster).alias("border_cluster"))
    labels = core.unionByName(border, True).unionByName(own.where("NOT is_core AND near IS NULL").select(*facts), True)
    return PositionLabels(internal, layout, _final_labels(labels, layout, settings))


def label_positions_cells(
    points: DataFrame,
    coords: str | Sequence[str],
    settings: DbscanSettings,
    dims: int | None = None,
    by: Sequence[str] = (),
) -> PositionLabels:
    """Labels in up to six dimensions without listing the pairs inside dense cells.

    All points of a small cell are within
    eps of each other, and a cell with ``min_pts`` of them is all core. In more
    than two dimensions a cell has too many possible neighbours to visit them
    all, so the occupied ones are found from pairs of larger cells (see
    :mod:`~densityscan.operators.cells`). The same pairs count the neighbours of
    points in sparse cells, link cells and find the clusters of border points.
    Cells that are already in one component are not compared any further.
    ``n_neighbors`` is left null for positions in dense cells.
    """
    internal, layout = _with_internal(points, coords, dims, by)
    mp, eps, metric = settings.min_pts, settings.eps, settings.metric
    small = metric.linked_side(eps, layout.dims)
    fine = max(0, math.ceil(math.log2(eps / small)))
    side = small * 2**fine
    if side <= eps:  # large cells must be wider than eps
        fine, side = fine + 1, side * 2
    places = [*layout.keys, *layout.coords]

    def tree_of(positions: DataFrame) -> CellTree:
        return CellTree.build(positions, layout, eps, metric, side, 1)

    tree = tree_of(collapse_positions(internal.select("point_id", *places), layout))
    placed = tree.positions.select("*", tree.cell(fine).alias("cell"))
    weights = placed.groupBy("cell").agg((F.sum("weight") >= mp).alias("dense"))
    pos = cut_lineage(placed.join(weights, "cell").select(*places, "pos_id", "weight", "cell", "dense", (~F.col("dense")).alias("sparse")))
    counts = neighbor_weights(pos, layout, eps, metric, wanted="sparse")
    known = pos.join(counts, "pos_id", "left").withColumn("is_core", F.col("dense") | (F.col("n_neighbors") >= mp))
    known = cut_lineage(known)
    reps = known.where("is_core").groupBy("cell").agg(F.min("pos_id").alias("rep"))
    core = cut_lineage(known.where("is_core").join(reps, "cell").select(*places, "pos_id", "weight", "rep"))

    # pairs of small cells with core points; most are linked by the first point of each
    core_tree = tree_of(core)
    facts = [F.min("rep").alias("rep"), *[F.min_by(c, "pos_id").alias(f"first{c}") for c in layout.coords]]
    pairs = core_tree.start(core_tree.summary(0, facts))
    for level in range(1, fine + 1):
        pairs = core_tree.split(pairs, core_tree.summary(level, facts))
    pairs = cut_lineage(pairs.where("lrep != rrep").select("*", F.col("lrep").alias("a"), F.col("rrep").alias("b")))
    linked = F.col("inside") | (metric.distance(*[[F.col(f"{s}first{c}") for c in layout.coords] for s in "lr"]) <= eps)
    roots = cut_lineage(connected_components(pairs.where(linked), "a", "b"))

    def root(end: str) -> DataFrame:
        return roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))

    # the others are compared only between different components
    apart = (
        pairs.where(~linked).join(root("a"), "a", "left").join(root("b"), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select(pairs.columns)
    )
    near = NearCells.find(core_tree, facts, start=(apart, fine), carry=["a", "b"])
    late = near.pairs.where("inside").select("a", "b").unionByName(near.close_positions(carry=["a", "b"]).select("a", "b"))
    late = cut_lineage(late.distinct())
    if not late.isEmpty():
        roots = connected_components(roots.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(late), "a", "b")
    clusters = core.join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "pos_id", (F.coalesce("root", "rep") + 1).alias("core_cluster")
    )

    labels = cut_lineage(known.drop("cell", "dense", "sparse").join(clusters, "pos_id", "left"))
    loose = F.count_if(~F.col("is_core")).alias("loose")
    near = NearCells.find(
        tree_of(labels),
        [loose, F.min("core_cluster").alias("core_cluster")],
        ((F.col("lloose") > 0) & F.col("rcore_cluster").isNotNull()) | ((F.col("rloose") > 0) & F.col("lcore_cluster").isNotNull()),
    )
    inside = near.pairs.where("inside")
    whole = inside.select(F.col("lat").alias("at"), F.col("rcore_cluster").alias("c")).unionByName(
        inside.select(F.col("rat").alias("at"), F.col("lcore_cluster").alias("c"))
    ).groupBy("at").agg(F.min("c").alias("core_cluster"))
    border = both_ways(near.close_positions(["is_core", "core_cluster"]), ["core_cluster"], ["is_core"]).unionByName(
        near.tree.members(near.levels, "pos_id", "is_core").join(whole, "at").select("pos_id", "is_core", "core_cluster")
    ).where("NOT is_core").groupBy("pos_id").agg(F.min("core_cluster").alias("border_cluster"))
    return PositionLabels(internal, layout, _final_labels(labels.join(border, "pos_id", "left"), layout, settings))


def _final_labels(labels: DataFrame, layout: Layout, settings: DbscanSettings) -> DataFrame:
    """Label columns from ``is_core``, ``core_cluster`` and ``border_cluster``."""
    is_border = ~F.col("is_core") & F.col("border_cluster").isNotNull()
    border_label = F.lit(0).cast("long") if settings.border_as_noise else F.col("border_cluster")
    return cut_lineage(labels.select(
        *layout.keys,
        *layout.coords,
        "pos_id",
        "weight",
        F.col("n_neighbors").cast("long").alias("n_neighbors"),
        "is_core",
        is_border.alias("is_border"),
        F.when(F.col("is_core"), F.col("core_cluster"))
        .when(is_border, border_label)
        .otherwise(F.lit(0))
        .cast("long")
        .alias("cluster_id"),
    ))


def labelling_plan(settings: DbscanSettings, dims: int):
    """The cheapest way to label positions: by tiles or cells in few dimensions, else from all pairs within eps."""
    if (settings.metric.from_differences and dims <= 2) or regions.applies(settings.metric, dims):
        return label_positions_tiled
    return label_positions_cells if applies(settings.metric, dims) else label_positions


def counted_labels(
    points: DataFrame, coords: str | Sequence[str], settings: DbscanSettings, dims: int | None = None
) -> PositionLabels:
    """Labels with the number of neighbours of every position, in dense cells too."""
    plan = labelling_plan(settings, len(coordinate_columns(coords, dims)))
    found = plan(points, coords, settings, dims)
    if plan is label_positions:
        return found
    counts = neighbor_weights(found.labels, found.layout, settings.eps, settings.metric)
    return PositionLabels(found.points, found.layout, found.labels.drop("n_neighbors").join(counts, "pos_id"))


def dbscan(
    points: DataFrame,
    coords: str | Sequence[str] = ("lat", "lon"),
    settings: DbscanSettings | None = None,
    dims: int | None = None,
    by: Sequence[str] = (),
    **kwargs,
) -> DataFrame:
    """Label every row of ``points`` with ``cluster_id`` (0 for noise).

    ``points`` needs a unique non-negative ``point_id``; all of its columns are
    kept. ``coords`` names the coordinate columns or an array column (then give
    ``dims``). ``by`` clusters each group separately. Keyword arguments
    (``eps``, ``min_pts``, ``metric``, ``border_as_noise``) build the settings.
    """
    settings = settings or DbscanSettings(**kwargs)
    plan = labelling_plan(settings, len(coordinate_columns(coords, dims)))
    out = plan(points, coords, settings, dims, by).attach()
    return out.drop("n_neighbors", "is_core", "is_border")


def compare_settings(
    points: DataFrame,
    coords: str | Sequence[str],
    choices: Sequence[DbscanSettings],
    dims: int | None = None,
) -> DataFrame:
    """One row per settings: ``eps, min_pts, n_clusters, n_core, n_border, n_noise, largest_cluster``.

    Roles are those of :func:`point_roles`, and clusters those of :func:`dbscan`.
    """
    n_dims = len(coordinate_columns(coords, dims))
    core, border, weight = F.col("is_core"), F.col("is_border"), F.col("weight")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, weight)), F.lit(0)).cast("long")

    rows = []
    for s in choices:
        plan = labelling_plan(s, n_dims)
        per_cluster = plan(points, coords, s, dims).labels.groupBy("cluster_id").agg(
            total(core).alias("core"), total(border).alias("border"), total(~core & ~border).alias("noise"),
            total(F.lit(True)).alias("size"),
        )
        found = F.col("cluster_id") != 0
        rows.append(
            per_cluster.agg(
                F.count_if(found).alias("n_clusters"),
                *[F.coalesce(F.sum(r), F.lit(0)).alias(f"n_{r}") for r in ("core", "border", "noise")],
                F.coalesce(F.max(F.when(found, F.col("size"))), F.lit(0)).alias("largest_cluster"),
            ).select(F.lit(s.eps).alias("eps"), F.lit(s.min_pts).alias("min_pts"), "*")
        )
    return reduce(DataFrame.unionByName, rows)


def point_roles(
    points: DataFrame,
    coords: str | Sequence[str] = ("lat", "lon"),
    settings: DbscanSettings | None = None,
    dims: int | None = None,
    **kwargs,
) -> DataFrame:
    """``point_id, n_neighbors, role`` with role core, border or noise."""
    settings = settings or DbscanSettings(**kwargs)
    out = counted_labels(points.select("point_id", *([coords] if isinstance(coords, str) else coords)), coords, settings, dims).attach()
    role = (
        F.when(F.col("is_core"), F.lit("core"))
        .when(F.col("is_border"), F.lit("border"))
        .otherwise(F.lit("noise"))
    )
    return out.select("point_id", "n_neighbors", role.alias("role"))


def core_components(
    points: DataFrame,
    coords: str | Sequence[str] = ("lat", "lon"),
    settings: DbscanSettings | None = None,
    dims: int | None = None,
    **kwargs,
) -> DataFrame:
    """``point_id, component_id`` for core points only; id = 1 + smallest point_id in it."""
    settings = settings or DbscanSettings(**kwargs)
    plan = labelling_plan(settings, len(coordinate_columns(coords, dims)))
    out = plan(points.select("point_id", *([coords] if isinstance(coords, str) else coords)), coords, settings, dims).attach()
    return out.where("is_core").select("point_id", F.col("cluster_id").alias("component_id"))


def role_counts(labelled: DataFrame) -> DataFrame:
    """One row of pair-free role totals from :func:`point_roles` output."""
    return labelled.agg(
        F.count_if(F.col("role") == "core").alias("n_core"),
        F.count_if(F.col("role") == "border").alias("n_border"),
        F.count_if(F.col("role") == "noise").alias("n_noise"),
    )


def noise_points(labelled: DataFrame) -> DataFrame:
    """Rows with cluster id 0."""
    return labelled.where(F.col("cluster_id") == 0)


def clustered_points(labelled: DataFrame) -> DataFrame:
    """Rows that belong to a cluster."""
    return labelled.where(F.col("cluster_id") != 0)


def cluster_counts(labelled: DataFrame) -> DataFrame:
    """Numbers of clusters, clustered points and noise points (noise is not a cluster)."""
    return labelled.agg(
        F.count_distinct(F.when(F.col("cluster_id") != 0, F.col("cluster_id"))).alias("n_clusters"),
        F.count_if(F.col("cluster_id") != 0).alias("n_clustered"),
        F.count_if(F.col("cluster_id") == 0).alias("n_noise"),
    )


def cluster_size_distribution(labelled: DataFrame) -> DataFrame:
    """How many clusters have each size (noise left out)."""
    sizes = labelled.where(F.col("cluster_id") != 0).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points")
    )
    return sizes.groupBy("n_points").agg(F.count(F.lit(1)).alias("n_clusters"))
