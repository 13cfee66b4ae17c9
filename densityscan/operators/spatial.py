"""Rectangles: zone membership, semi-joins on keys, and adaptive density tiles.

Zone membership is a range join. Rather than comparing every point with every
zone, zones are copied to the grid cells they cover and points meet them by an
equi-join on the cell, then the exact edge tests run. Spark chooses between a
broadcast and a shuffle by the size of the zone cells.

Density tiles recursively halve the bounding box along its longest side where
points are dense. All tiles of one level have the same shape, so the cut
sequence follows from the bounding box alone, every point knows its finest
tile from arithmetic, and the tree reduces to counting points per finest tile
(at most 2**levels rows) and summing them up the levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells per zone side aimed at when choosing the zone grid.
ZONE_CELLS_PER_SIDE = 4


def in_box(lat: Column, lon: Column, min_lat, min_lon, max_lat, max_lon, upper_closed) -> Column:
    """Lower edges inside; upper edges inside only when ``upper_closed``."""
    upper = F.when(upper_closed, (lat <= max_lat) & (lon <= max_lon)).otherwise(
        (lat < max_lat) & (lon < max_lon)
    )
    return (min_lat <= lat) & (min_lon <= lon) & upper


def box_filter(
    points: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    cell: float | None = None,
) -> DataFrame:
    """Rows ``zone_id`` + every point column, one per (zone, point inside it).

    ``zones`` has ``zone_id, min_lat, min_lon, max_lat, max_lon, upper_closed``;
    corners are taken as given, so a zone with a minimum above its maximum holds
    nothing.
    """
    z = zones.select("zone_id", "min_lat", "min_lon", "max_lat", "max_lon", "upper_closed").where(
        (F.col("min_lat") <= F.col("max_lat")) & (F.col("min_lon") <= F.col("max_lon"))
    )
    if cell is None:
        ext = z.agg(
            F.max(F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lon") - F.col("min_lon")))
        ).first()[0]
        cell = (ext or 1.0) / ZONE_CELLS_PER_SIDE or 1.0
    g = F.lit(cell)
    zc = z.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lat") / g), F.floor(F.col("max_lat") / g))).alias("_ci"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("min_lon") / g), F.floor(F.col("max_lon") / g))).alias("_cj"),
    )
    p = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        "*", F.floor(F.col(lat) / g).alias("_ci"), F.floor(F.col(lon) / g).alias("_cj")
    )
    j = p.join(zc, ["_ci", "_cj"]).where(
        in_box(F.col(lat), F.col(lon), F.col("min_lat"), F.col("min_lon"), F.col("max_lat"), F.col("max_lon"), F.col("upper_closed"))
    )
    return j.select("zone_id", *points.columns)


def zone_point_counts(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct points and devices inside each zone; every zone listed, empty ones with 0."""
    inside = box_filter(points.select("point_id", "device_id", "lat", "lon"), zones)
    counts = inside.groupBy("zone_id").agg(
        F.count_distinct("point_id").alias("n_points"), F.count_distinct("device_id").alias("n_devices")
    )
    return zones.select("zone_id", "zone_name").join(counts, "zone_id", "left").select(
        "zone_id",
        "zone_name",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_devices", F.lit(0)).cast("long").alias("n_devices"),
    )


def keep_points(points: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs in ``keys``; repeated keys do not repeat rows (a semi-join)."""
    return points.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")


# ---------------------------------------------------------------- density tiles


def _cut_plan(
    lower: Sequence[float], upper: Sequence[float], eps: float, levels: int, parts: int
) -> list[int]:
    """Axis cut at each level while sides stay >= 2 * eps: longest side, lowest axis on a tie."""
    sides = [u - l for l, u in zip(lower, upper)]
    plan = []
    for _ in range(levels):
        axis = max(range(len(sides)), key=lambda i: (sides[i], -i))
        new_side = sides[axis] / parts
        if any((new_side if i == axis else s) < 2 * eps for i, s in enumerate(sides)):
            break
        sides[axis] = new_side
        plan.append(axis)
    return plan


def _boundaries(lo: float, hi: float, cuts: int, parts: int) -> list[float]:
    """Edges after cutting ``[lo, hi]`` ``cuts`` times into ``parts`` equal parts, recursively."""
    edges = [lo, hi]
    for _ in range(cuts):
        nxt = []
        for x, y in zip(edges[:-1], edges[1:]):
            nxt += [x + (y - x) * k / parts for k in range(parts)]
        edges = nxt + [hi]
    return edges


def _finest_index(x: Column, edges: list[float]) -> Column:
    """Index of the part holding ``x`` (lower edges inside; the maximum goes to the last part)."""
    n = len(edges) - 1
    lo, hi = edges[0], edges[-1]
    if n == 1 or hi == lo:
        return F.lit(0).cast("long")
    arr = F.array(*[F.lit(e) for e in edges])
    guess = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(n)).cast("int")
    g = F.least(F.greatest(guess, F.lit(0)), F.lit(n - 1))
    # edges are equal parts up to rounding, so one step of correction is exact
    return (
        F.when(x < F.element_at(arr, g + 1), g - 1)
        .when((g < n - 1) & (x >= F.element_at(arr, g + 2)), g + 1)
        .otherwise(g)
    ).cast("long")


def density_tiles(
    points: DataFrame,
    coords: str | Sequence[str] = ("lat", "lon"),
    eps: float = 1e-4,
    threshold: int = 50_000,
    levels: int = 10,
    parts: int = 2,
    dims: int | None = None,
    assign: bool = False,
) -> DataFrame:
    """Adaptive density map of the points.

    Returns one row per final tile: ``level, lower, upper, n_points`` (corner
    arrays). A tile is cut in ``parts`` equal parts across its longest side when
    its level is below ``levels``, the parts keep every side ``>= 2 * eps``, and
    at least one part holds ``threshold`` points. Empty parts stay tiles.
    With ``assign`` it returns instead ``point_id, lower, upper``: the tile
    holding each point.
    """
    from densityscan.operators.points import axis_bounds, normalize

    norm, layout = normalize(points, coords, dims)
    bounds = axis_bounds(norm, layout)
    spark = points.sparkSession
    if any(b[0] is None for b in bounds):
        schema = "point_id long, lower array<double>, upper array<double>" if assign else (
            "level int, lower array<double>, upper array<double>, n_points long")
        return spark.createDataFrame([], schema)
    lower = [b[0] for b in bounds]
    upper = [b[1] for b in bounds]
    plan = _cut_plan(lower, upper, eps, levels, parts)
    depth = len(plan)
    cuts = [plan.count(a) for a in range(layout.dims)]
    edges = [_boundaries(lower[a], upper[a], cuts[a], parts) for a in range(layout.dims)]
    idx = [_finest_index(F.col(c), edges[a]).alias(f"_i{a}") for a, c in enumerate(layout.coords)]
    keyed = norm.select("point_id", *idx)
    finest = keyed.groupBy(*[f"_i{a}" for a in range(layout.dims)]).count()
    # at most parts**depth rows from here on
    rows = finest.collect()
    counts = {tuple(r[f"_i{a}"] for a in range(layout.dims)): r["count"] for r in rows}

    def cuts_at(level: int) -> list[int]:
        return [plan[:level].count(a) for a in range(layout.dims)]

    def tile_count(level: int, t: tuple[int, ...]) -> int:
        c = cuts_at(level)
        shift = [cuts[a] - c[a] for a in range(layout.dims)]
        return sum(
            n for f, n in counts.items()
            if all(f[a] // (parts ** shift[a]) == t[a] for a in range(layout.dims))
        )

    def children(level: int, t: tuple[int, ...]) -> list[tuple[int, ...]]:
        a = plan[level]
        return [tuple(t[i] * parts + k if i == a else t[i] for i in range(len(t))) for k in range(parts)]

    final = []
    stack = [(0, tuple(0 for _ in range(layout.dims)))]
    while stack:
        level, t = stack.pop()
        if level < depth:
            kids = children(level, t)
            if max(tile_count(level + 1, k) for k in kids) >= threshold:
                stack += [(level + 1, k) for k in kids]
                continue
        final.append((level, t))

    def corners(level: int, t: tuple[int, ...]) -> tuple[list[float], list[float]]:
        c = cuts_at(level)
        lo, hi = [], []
        for a in range(layout.dims):
            step = parts ** (cuts[a] - c[a])
            lo.append(edges[a][t[a] * step])
            hi.append(edges[a][(t[a] + 1) * step])
        return lo, hi

    tiles = []
    for level, t in final:
        lo, hi = corners(level, t)
        tiles.append((level, lo, hi, tile_count(level, t), t))
    if not assign:
        return spark.createDataFrame(
            [(lv, lo, hi, n) for lv, lo, hi, n, _ in tiles],
            "level int, lower array<double>, upper array<double>, n_points long",
        )
    # finest index -> tile, at most parts**depth rows: a broadcast lookup
    lookup = []
    for f in counts:
        for lv, lo, hi, _, t in tiles:
            c = cuts_at(lv)
            shift = [cuts[a] - c[a] for a in range(layout.dims)]
            if all(f[a] // (parts ** shift[a]) == t[a] for a in range(layout.dims)):
                lookup.append((*f, lo, hi))
                break
    schema = ", ".join([f"_i{a} long" for a in range(layout.dims)] + ["lower array<double>", "upper array<double>"])
    table = spark.createDataFrame(lookup, schema)
    return keyed.join(F.broadcast(table), [f"_i{a}" for a in range(layout.dims)]).select(
        "point_id", "lower", "upper"
    )
