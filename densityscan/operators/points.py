"""Point tables: normalising coordinates, stable ids, bounds and coincident groups.

Every operator works on a *point table*: a ``point_id`` column of unique
non-negative longs plus coordinate columns. Coordinates are named either as a
list of numeric columns (``["lat", "lon"]``) or as one array column
(``"coords"``) of known length. Internally they become ``_c0 .. _c{d-1}`` and
optional grouping keys become ``_g0 ..``; clustering within groups (per day, per
device) is just an extra equi-join key everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Names of the internal coordinate and group columns of a point table."""

    dims: int
    groups: int = 0

    @property
    def coords(self) -> list[str]:
        return [f"_c{i}" for i in range(self.dims)]

    @property
    def keys(self) -> list[str]:
        return [f"_g{i}" for i in range(self.groups)]

    def cols(self, prefix: str = "") -> list[Column]:
        return [F.col(f"{prefix}{c}") for c in self.coords]


def coordinate_columns(coords: str | Sequence[str], dims: int | None = None) -> list[Column]:
    """Coordinate expressions for a list of columns or an array column of ``dims`` entries."""
    if isinstance(coords, str):
        if dims is None:
            raise ValueError("an array coordinate column needs its dimension")
        # get, not []: filters on coordinates may run before the one that drops ragged rows
        return [F.get(F.col(coords), i).cast("double") for i in range(dims)]
    return [F.col(c).cast("double") for c in coords]


def normalize(
    points: DataFrame,
    coords: str | Sequence[str],
    dims: int | None = None,
    by: Sequence[str] = (),
    id_col: str = "point_id",
) -> tuple[DataFrame, Layout]:
    """Project a user table to ``point_id, _g.., _c..`` (and nothing else)."""
    cols = coordinate_columns(coords, dims)
    layout = Layout(len(cols), len(by))
    out = points.select(
        F.col(id_col).cast("long").alias("point_id"),
        *[F.col(g).alias(k) for g, k in zip(by, layout.keys)],
        *[c.alias(n) for c, n in zip(cols, layout.coords)],
    )
    return out, layout


def collapse_positions(norm: DataFrame, layout: Layout) -> DataFrame:
    """One row per distinct position: ``pos_id`` (smallest point_id there) and ``weight``.

    Coincident points are always within any eps of each other, so a position
    stands for all its points at once. This is what keeps a parked vehicle
    sending thousands of identical fixes from turning into millions of pairs.
    The aggregate is combinable, so a hot position is pre-aggregated map-side.
    """
    return norm.groupBy(*layout.keys, *layout.coords).agg(
        F.min("point_id").alias("pos_id"), F.count(F.lit(1)).alias("weight")
    )


def attach_positions(norm: DataFrame, labelled_positions: DataFrame, layout: Layout) -> DataFrame:
    """Join per-position results back to every point at that position."""
    return norm.join(labelled_positions, on=[*layout.keys, *layout.coords], how="inner")


def prepare_points(
    points: DataFrame,
    coords: str | Sequence[str],
    dims: int | None = None,
    id_col: str | None = "point_id",
) -> DataFrame:
    """Give each point a stable unique id and its distance from the origin.

    With ``id_col`` the user's key is the id, which is what makes later
    self-joins and cluster ids repeatable. Without one, ids come from
    ``monotonically_increasing_id`` and are materialized by a checkpoint before
    anything reads them twice, because they depend on partitioning.
    """
    cols = coordinate_columns(coords, dims)
    dist = F.sqrt(sum((c * c for c in cols[1:]), cols[0] * cols[0]))
    arr = F.array(*cols)
    if id_col is None:
        from densityscan.runtime import cut_lineage

        with_id = points.withColumn("point_id", F.monotonically_increasing_id())
        with_id = cut_lineage(with_id)
        return with_id.select("point_id", arr.alias("coords"), dist.alias("dist_origin"))
    return points.select(
        F.col(id_col).cast("long").alias("point_id"), arr.alias("coords"), dist.alias("dist_origin")
    )


def dataset_bounds(points: DataFrame, coords: str = "coords") -> DataFrame:
    """Number of dimensions and the minimum and maximum of each coordinate.

    ``posexplode`` turns the array into (dim, value) rows and one grouped
    aggregate does the rest, so the pass is fully parallel with partial
    aggregation; the result has one row per dimension.
    """
    exploded = points.select(F.posexplode(coords).alias("dim", "value"))
    per_dim = exploded.groupBy("dim").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    # per_dim has one row per dimension, so this window runs over a tiny table
    everything = Window.partitionBy()
    return per_dim.select(
        F.col("dim").cast("int"),
        (F.max("dim").over(everything) + 1).cast("int").alias("d"),
        "min_value",
        "max_value",
    )


def axis_bounds(norm: DataFrame, layout: Layout) -> list[tuple[float, float]]:
    """Minimum and maximum of every coordinate (one small aggregate)."""
    aggs = []
    for c in layout.coords:
        aggs += [F.min(c), F.max(c)]
    row = norm.agg(*aggs).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(layout.dims)]


def coincident_point_groups(points: DataFrame, coords: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """Collapse points at identical positions into weighted rows."""
    return points.groupBy(*coords).agg(
        F.count(F.lit(1)).alias("weight"), F.min("point_id").alias("min_point_id")
    )
