"""Fleet analyses built on the clustering: hotspots by day, device, driver and zone.

Everything here starts from the decoded fix table (``gps_fixes``) and its
cleaned form (:func:`densityscan.sources.fixes.clean_fixes`), and is a chain
of joins, windows and grouped aggregates. Clustering inside groups (per day,
per device) passes the group as an extra key to the distance join, so all
groups are clustered together in the same jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from densityscan.functions.distance import METRICS
from densityscan.operators import clustering, spatial, summary
from densityscan.plans.trips import as_of, driver_key, trip_steps
from densityscan.runtime import cut_lineage
from densityscan.settings import DbscanSettings
from densityscan.sources import sinks
from densityscan.sources.fixes import clean_fixes, dedup_messages, utc_day

GPS = ("lat", "lon")
HOTSPOT = DbscanSettings(eps=8e-4, min_pts=2)


def fleet_labels(fixes: DataFrame, settings: DbscanSettings = HOTSPOT) -> DataFrame:
    """Valid fixes labelled by the hotspot clustering."""
    return clustering.dbscan(clean_fixes(fixes), GPS, settings)


def fleet_hotspot_report(
    fixes: DataFrame, out_dir: str | None = None, settings: DbscanSettings = HOTSPOT, overwrite: bool = False
) -> DataFrame:
    """The hotspot report on the fix table: summary row and band per cluster.

    Null speeds are left out of means and of the measure range; a cluster
    without any speed has mean NaN, step 1 and no band. With ``out_dir`` it
    writes ``points``, ``summary`` and ``bands`` like the export report.
    """
    labelled = cut_lineage(fleet_labels(fixes, settings))
    rows = cut_lineage(summary.cluster_summary(labelled))
    if out_dir is not None:
        sinks.write_geo_labeled_points(labelled, f"{out_dir}/points", overwrite)
        sinks.write_cluster_summary(rows, f"{out_dir}/summary", overwrite)
        sinks.write_summary_bands(rows, f"{out_dir}/bands", overwrite)
    return rows


def _group_centroids(labelled: DataFrame, keys: list[str]) -> DataFrame:
    return labelled.where(F.col("cluster_id") != 0).groupBy(*keys, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        summary.exact_mean("lat").alias("lat"),
        summary.exact_mean("lon").alias("lon"),
        summary.exact_mean("measure").alias("avg_measure"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def daily_hotspots(fixes: DataFrame, settings: DbscanSettings = HOTSPOT) -> DataFrame:
    """Each UTC day clustered on its own: ``day, cluster_id, n_points, lat, lon, avg_measure``."""
    pts = clean_fixes(fixes).where(F.col("ts").isNotNull()).withColumn(
        "day", utc_day(F.col("ts"))
    )
    labelled = clustering.dbscan(pts, GPS, settings, by=["day"])
    return _group_centroids(labelled, ["day"]).drop("first_ts", "last_ts")


STOP_SPEED_KMH = 5.0
STOPS = DbscanSettings(eps=2e-4, min_pts=5)


def device_stop_clusters(fixes: DataFrame, settings: DbscanSettings = STOPS) -> DataFrame:
    """Each device's slow fixes clustered on their own: stopping places with first and last time."""
    pts = clean_fixes(fixes).where(F.col("measure") < STOP_SPEED_KMH)
    labelled = clustering.dbscan(pts, GPS, settings, by=["device_id"])
    return _group_centroids(labelled, ["device_id"]).select(
        "device_id", "cluster_id", "n_points", "lat", "lon", "first_ts", "last_ts"
    )


def fatigue_hotspots(alerts_points: DataFrame, settings: DbscanSettings = HOTSPOT) -> DataFrame:
    """Clusters of fatigue alert positions with size, mean level and number of devices."""
    labelled = clustering.dbscan(alerts_points, GPS, settings)
    return labelled.where(F.col("cluster_id") != 0).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        summary.exact_mean("lat").alias("lat"),
        summary.exact_mean("lon").alias("lon"),
        F.avg(F.col("measure").cast(summary._EXACT)).cast("double").alias("avg_level"),
        F.count_distinct("device_id").alias("n_devices"),
    )


def attribute_drivers(points: DataFrame, shifts: DataFrame) -> DataFrame:
    """``point_id, driver``: the driver of the latest shift of the same device at or before the fix.

    Ties on the shift time go to the largest shift_id; names are trimmed and
    lower-cased; no earlier shift, a null name or a fix without a time gives null.
    """
    drivers = shifts.dropDuplicates(["shift_id"]).select(
        "device_id", "ts", "shift_id", driver_key(F.col("driver_name")).alias("driver")
    )
    found = as_of(points.select("point_id", "device_id", "ts"), drivers, "device_id", "shift_id", "shift")
    return found.select("point_id", "shift.driver")


def driver_hotspots(fixes: DataFrame, shifts: DataFrame, settings: DbscanSettings = HOTSPOT) -> DataFrame:
    """Fixes per (hotspot, driver at the wheel), the null driver included."""
    labelled = fleet_labels(fixes, settings).where(F.col("cluster_id") != 0)
    drivers = attribute_drivers(labelled.select("point_id", "device_id", "ts"), shifts)
    return labelled.select("point_id", "cluster_id").join(drivers, "point_id", "left").groupBy(
        "cluster_id", "driver"
    ).agg(F.count(F.lit(1)).alias("n_points"))


def hotspot_zone_overlap(fixes: DataFrame, zones: DataFrame, settings: DbscanSettings = HOTSPOT) -> DataFrame:
    """``cluster_id, zone_id, n_points`` for every zone containing a hotspot's centre."""
    cen = summary.cluster_centroids(fleet_labels(fixes, settings))
    inside = spatial.box_filter(cen.select("cluster_id", "n_points", "lat", "lon"), zones)
    return inside.select("cluster_id", "zone_id", "n_points")


# Centres of hotspots in consecutive weeks closer than this (degrees) are the same hotspot.
WEEK_MATCH_RADIUS = 2e-3


def hotspot_changes_between_weeks(
    fixes: DataFrame, settings: DbscanSettings = HOTSPOT, match_radius: float = WEEK_MATCH_RADIUS
) -> DataFrame:
    """How hotspots changed from one ISO week to the next.

    Each week is clustered on its own. A hotspot of week w+1 continues the
    nearest hotspot of week w whose centre lies within ``match_radius``.
    ``change`` is ``appeared`` (no predecessor), ``vanished`` (no successor in
    the next week), ``grew``, ``shrank`` or ``same`` by point count.
    Columns: ``week, cluster_id, prev_cluster_id, n_points, prev_n_points, lat, lon, change``.
    """
    from densityscan.operators.neighbors import probe_join
    from densityscan.operators.points import Layout

    pts = clean_fixes(fixes).where(F.col("ts").isNotNull()).withColumn(
        "week", F.trunc(utc_day(F.col("ts")), "week")
    )
    labelled = clustering.dbscan(pts, GPS, settings, by=["week"])
    cen = cut_lineage(_group_centroids(labelled, ["week"]).select("week", "cluster_id", "n_points", "lat", "lon"))
    lay = Layout(2)
    cur = cen.select(
        F.col("cluster_id").alias("probe_id"), "week", F.col("lat").alias("_c0"), F.col("lon").alias("_c1")
    )
    prev = cen.select(
        F.col("lat").alias("_c0"), F.col("lon").alias("_c1"), F.col("cluster_id").alias("pos_id"),
        F.date_add("week", 7).alias("match_week"), F.col("n_points").alias("prev_n"),
    )
    hits = probe_join(cur.drop("week"), lay, prev, lay, match_radius).join(
        cur.select("probe_id", "week"), "probe_id"
    ).where(F.col("week") == F.col("match_week"))
    best = hits.groupBy("probe_id").agg(
        F.min_by(F.struct("pos_id", "prev_n"), F.struct("distance", "pos_id")).alias("m")
    ).select(F.col("probe_id").alias("cluster_id"), F.col("m.pos_id").alias("prev_cluster_id"),
             F.col("m.prev_n").alias("prev_n_points"))
    now = cen.join(best, "cluster_id", "left")
    change = (
        F.when(F.col("prev_cluster_id").isNull(), F.lit("appeared"))
        .when(F.col("n_points") > F.col("prev_n_points"), F.lit("grew"))
        .when(F.col("n_points") < F.col("prev_n_points"), F.lit("shrank"))
        .otherwise(F.lit("same"))
    )
    continuing = now.select(
        "week", "cluster_id", "prev_cluster_id", "n_points", "prev_n_points", "lat", "lon", change.alias("change")
    )
    first_week, last_week = cen.agg(F.min("week"), F.max("week")).first()
    continuing = continuing.where(F.col("week") > F.lit(first_week))  # the first week has none to compare with
    successors = best.where(F.col("prev_cluster_id").isNotNull()).select(
        F.col("prev_cluster_id").alias("cluster_id")
    ).distinct()
    vanished = cen.where(F.col("week") < F.lit(last_week)).join(successors, "cluster_id", "left_anti").select(
        F.date_add("week", 7).alias("week"),
        F.lit(None).cast("long").alias("cluster_id"),
        F.col("cluster_id").alias("prev_cluster_id"),
        F.lit(0).cast("long").alias("n_points"),
        F.col("n_points").alias("prev_n_points"),
        "lat",
        "lon",
        F.lit("vanished").alias("change"),
    ) if last_week is not None else None
    return continuing if vanished is None else continuing.unionByName(vanished)


# ------------------------------------------------------------------ fix tables

LATE_AFTER_SECONDS = 600


def late_fix_report(fixes: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per device and UTC day of ``ts``: fixes, late fixes and the largest delay in seconds."""
    d = dedup_messages(fixes.select("fix_id", "device_id", "ts", "received_at")).where(
        F.col("ts").isNotNull()
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    return d.select("device_id", utc_day(F.col("ts")).alias("day"), delay.alias("delay")).groupBy(
        "device_id", "day"
    ).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count_if(F.col("delay") > late_after).alias("n_late"),
        F.max("delay").alias("max_delay_s"),
    )


def step_lengths(fixes: DataFrame) -> DataFrame:
    """``point_id, prev_point_id, distance``: Euclidean length of each trip step (degrees)."""
    s = trip_steps(fixes)
    d = METRICS["euclidean"].distance([F.col("prev_lat"), F.col("prev_lon")], [F.col("lat"), F.col("lon")])
    return s.select("point_id", "prev_point_id", d.alias("distance"))


def step_metrics(fixes: DataFrame) -> DataFrame:
    """Each trip step under the four built-in metrics."""
    s = trip_steps(fixes)
    a, b = [F.col("prev_lat"), F.col("prev_lon")], [F.col("lat"), F.col("lon")]
    return s.select("point_id", *[m.distance(a, b).alias(name) for name, m in METRICS.items()])


def merge_fix_batch(batch: DataFrame, table_path: str) -> None:
    """Merge a batch of decoded messages into the fix table at ``table_path``, keyed by fix_id.

    The table is partitioned by the UTC day of arrival. A resent message is an
    exact copy, so its first copy is on the same day: the batch is compared with
    the days it touches only, and only fixes that are new are appended. Nothing
    is rewritten. Replaying a batch, merging in any order, or rerunning after a
    write that stopped halfway never duplicates or loses a fix. One writer at a time.
    """
    batch = batch.withColumn("day", utc_day(F.col("received_at"))).dropDuplicates(["fix_id"])
    table = fix_table(batch, table_path)
    if table is not None:
        days = [r.day for r in batch.select("day").distinct().collect()]
        known = table.where(F.col("day").isin(days)).select("day", "fix_id")
        batch = cut_lineage(batch.join(known, ["day", "fix_id"], "left_anti"))
    batch.write.mode("append").partitionBy("day").parquet(table_path)


def fix_table(like: DataFrame, table_path: str) -> DataFrame | None:
    """The fix table at ``table_path`` with the columns of ``like``; None before the first merge."""
    try:
        return like.sparkSession.read.schema(like.schema).parquet(table_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fix_table_upsert(fixes: DataFrame, table_path: str) -> DataFrame:
    """Merge ``fixes`` into the table in batches by UTC week of arrival; return the table.

    The first batch is merged twice to show that replaying changes nothing.
    """
    week = F.trunc(utc_day(F.col("received_at")), "week")
    weeks = [r.week for r in fixes.select(week.alias("week")).distinct().orderBy("week").collect()]
    for w in weeks[:1] + weeks:
        merge_fix_batch(fixes.where(week == F.lit(w)), table_path)
    table = fix_table(fixes, table_path)
    return fixes if table is None else table.select(*fixes.columns)
