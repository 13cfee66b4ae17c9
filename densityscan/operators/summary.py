"""Per-cluster map summary: centre, farthest member, mean measure and display scales.

All of it is grouped aggregation over labelled points (``point_id, lat, lon,
measure, cluster_id``), so a cluster is never collected into one task: means
and counts are combinable, and the farthest member is a ``max_by`` over the
points joined with their centroid.

Means are taken over exact decimals and converted to double once. Positions
and speeds are short decimal numbers, so this gives the correctly rounded mean
and keeps a mean of exactly 30 from landing at 29.999999999999996 and
changing its speed band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.functions import scales

# Sums run in decimal(38, 18): 20 integer digits cover any position or speed
# total, and 18 fraction digits hold every double written in short form.
_EXACT = "decimal(38,18)"

# Tasks that share the search for a cluster's farthest member.
EXTREME_PARTS = 32


def exact_mean(c: str) -> Column:
    """Mean of a double column computed over exact decimals; NaN when no values.

    A group with a value that no decimal holds gets the ordinary mean.
    """
    exact = F.try_avg(F.col(c).try_cast(_EXACT)).cast("double")
    fits = F.count(F.col(c).try_cast(_EXACT)) == F.count(c)
    return F.coalesce(F.when(fits, exact), F.avg(c), F.lit(float("nan")))


def round_significant(c: Column, digits: int = 12) -> Column:
    """``c`` rounded to ``digits`` significant digits (for tie-breaking equal distances)."""
    return F.format_string(f"%.{digits - 1}e", c).cast("double")


def measure_range(points: DataFrame, measure: str = "measure") -> DataFrame:
    """Minimum and maximum measure over every point, noise included."""
    return points.agg(F.min(measure).alias("min_measure"), F.max(measure).alias("max_measure"))


def cluster_centroids(labelled: DataFrame, include_noise: bool = False) -> DataFrame:
    """``cluster_id, n_points, lat, lon, avg_measure`` per cluster."""
    src = labelled if include_noise else labelled.where(F.col("cluster_id") != 0)
    return src.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        exact_mean("lat").alias("lat"),
        exact_mean("lon").alias("lon"),
        exact_mean("measure").alias("avg_measure"),
    )


def cluster_extremes(
    labelled: DataFrame, centroids: DataFrame | None = None, legacy: bool = False
) -> DataFrame:
    """Member farthest from its cluster's centroid: ``cluster_id, extreme_point_id,
    extreme_lat, extreme_lon, radius``.

    Distances equal to 12 significant digits tie; ties go to the smallest
    point_id. With ``legacy`` a cluster of radius 0 reports (0, 0).
    """
    if centroids is None:
        centroids = cluster_centroids(labelled, include_noise=legacy)
    # a cluster may hold most points: its members meet copies of the centroid in several tasks
    cen = centroids.select(
        "cluster_id",
        F.col("lat").alias("_clat"),
        F.col("lon").alias("_clon"),
        F.explode(F.sequence(F.lit(0), F.lit(EXTREME_PARTS - 1))).alias("_part"),
    )
    part = F.pmod(F.xxhash64("point_id"), F.lit(EXTREME_PARTS)).cast("int")
    j = labelled.select("cluster_id", "point_id", "lat", "lon", part.alias("_part")).join(cen, ["cluster_id", "_part"])
    dist = F.sqrt((F.col("lat") - F.col("_clat")) ** 2 + (F.col("lon") - F.col("_clon")) ** 2)
    j = j.select("*", dist.alias("_d"))
    order = F.struct(round_significant(F.col("_d")).alias("d"), (-F.col("point_id")).alias("id"))
    best = (
        j.select("cluster_id", "_part", F.struct("point_id", "lat", "lon", "_d").alias("x"), order.alias("o"))
        .groupBy("cluster_id", "_part")
        .agg(F.max_by("x", "o").alias("x"), F.max("o").alias("o"))
        .groupBy("cluster_id")
        .agg(F.max_by("x", "o").alias("x"))
    )
    out = best.select(
        "cluster_id",
        F.col("x.point_id").alias("extreme_point_id"),
        F.col("x.lat").alias("extreme_lat"),
        F.col("x.lon").alias("extreme_lon"),
        F.col("x._d").alias("radius"),
    )
    if legacy:
        zero = F.col("radius") == 0
        out = out.withColumns(
            {
                "extreme_lat": F.when(zero, F.lit(0.0)).otherwise(F.col("extreme_lat")),
                "extreme_lon": F.when(zero, F.lit(0.0)).otherwise(F.col("extreme_lon")),
            }
        )
    return out


def cluster_measure_offsets(labelled: DataFrame) -> DataFrame:
    """Per cluster: ``max(0, mean - own minimum)`` of the measure and the smallest member's position."""
    c = labelled.where(F.col("cluster_id") != 0).groupBy("cluster_id").agg(
        exact_mean("measure").alias("_avg"),
        F.min("measure").alias("_min"),
        F.min_by(F.struct("lat", "lon"), F.col("point_id")).alias("_anchor"),
    )
    return c.select(
        "cluster_id",
        F.greatest(F.col("_avg") - F.col("_min"), F.lit(0.0)).alias("offset"),
        F.col("_anchor.lat").alias("anchor_lat"),
        F.col("_anchor.lon").alias("anchor_lon"),
    )


SUMMARY_COLUMNS = [
    "cluster_id", "n_points", "lat", "lon", "extreme_lat", "extreme_lon", "avg_measure",
    "log_scale", "minmax_scale", "step_scale", "north", "south", "east", "west",
]


def cluster_summary(
    labelled: DataFrame,
    legacy: bool = False,
    log_formula: bool = False,
    with_band: bool = True,
) -> DataFrame:
    """The map summary row of every cluster (and of noise with ``legacy``).

    ``minmax_scale`` uses the measure range of all points, noise included.
    """
    rng = measure_range(labelled).first()
    lo, hi = rng["min_measure"], rng["max_measure"]
    cen = cluster_centroids(labelled, include_noise=legacy)
    ext = cluster_extremes(labelled, cen, legacy=legacy)
    j = cen.join(ext, "cluster_id")
    avg = F.col("avg_measure")
    extent = scales.cluster_extent(F.col("lat"), F.col("lon"), F.col("radius"), legacy=legacy)
    out = j.select(
        "cluster_id",
        "n_points",
        "lat",
        "lon",
        "extreme_lat",
        "extreme_lon",
        "avg_measure",
        (scales.log_scale_formula(avg) if log_formula else scales.log_scale()).alias("log_scale"),
        scales.minmax_scale(avg, lo, hi).alias("minmax_scale"),
        scales.step_scale(avg).alias("step_scale"),
        *[v.alias(k) for k, v in extent.items()],
    )
    if with_band:
        out = out.withColumn("band", scales.measure_band(avg))
    return out


def band_counts(summary: DataFrame, n_bands: int = len(scales.BAND_EDGES) + 1) -> DataFrame:
    """Clusters per speed band, every band listed (empty ones with 0)."""
    counts = summary.where(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_clusters")
    )
    bands = summary.sparkSession.range(1, n_bands + 1).select(F.col("id").cast("int").alias("band"))
    return F.broadcast(bands).join(counts, "band", "left").select(
        "band", F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters")
    )
