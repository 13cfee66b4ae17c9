"""Trips and events: session figures, zone visits, and positions or drivers as of a moment.

Vehicles differ widely in how much they send, and a parked one reports all day.
Nothing here therefore orders all rows of a device or trip in one task: time is
cut into hour buckets, windows run inside a bucket, and what one bucket hands to
the next is found on the small table of bucket ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from densityscan.operators.spatial import box_filter
from densityscan.sources.fixes import clean_fixes, dedup_messages, finite, usable_position

BUCKET_SECONDS = 3600
EARTH_RADIUS_KM = 6371.0


def hour_bucket(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(BUCKET_SECONDS))


def as_of(events: DataFrame, facts: DataFrame, key: str, order: str, found: str) -> DataFrame:
    """Every row of ``events`` with the latest fact of its ``key`` at or before its ``ts``.

    ``facts`` has ``key``, ``ts``, a tie-breaker ``order`` (the largest wins)
    and payload columns, which arrive as the struct ``found``; it is null when
    there is no earlier fact. Events without a time find nothing.
    """
    payload = [c for c in facts.columns if c not in (key, "ts", order)]
    f = facts.where(F.col("ts").isNotNull()).select(
        F.col(key).alias("k"), hour_bucket(F.col("ts")).alias("bucket"), "ts", F.col(order).alias("tie"),
        F.struct(*payload).alias("fact"),
    )
    e = events.select(F.col(key).alias("k"), hour_bucket(F.col("ts")).alias("bucket"), "ts", F.struct("*").alias("event"))
    asked = e.select("k", "bucket").distinct()
    ends = f.groupBy("k", "bucket").agg(F.max_by("fact", F.struct("ts", "tie")).alias("end"))
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ends.withColumn("asked", F.lit(False))
        .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .groupBy("k", "bucket")
        .agg(F.max("asked").alias("asked"), F.first("end", ignorenulls=True).alias("end"))
        .withColumn("carried", F.last("end", ignorenulls=True).over(earlier))
        .where("asked")
        .select("k", "bucket", "carried")
    )
    so_far = (
        Window.partitionBy("k", "bucket")
        .orderBy("ts", F.col("event").isNotNull(), "tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = (
        f.join(asked, ["k", "bucket"], "left_semi")
        .unionByName(e, allowMissingColumns=True)
        .withColumn("inside", F.last("fact", ignorenulls=True).over(so_far))
        .where(F.col("event").isNotNull())
    )
    same = (F.col("r.k") == F.col("c.k")) & (F.col("r.bucket") == F.col("c.bucket"))
    return rows.alias("r").join(carried.alias("c"), same, "left").select(
        "r.event.*", F.when(F.col("r.ts").isNotNull(), F.coalesce("inside", "carried")).alias(found)
    )


def numbered(rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their place ``name`` in each group, from 1 without gaps, by ``ts`` and ``point_id``."""
    cut = rows.withColumn("_bucket", hour_bucket(F.col("ts")))
    inside = Window.partitionBy(*by, "_bucket").orderBy("ts", "point_id")
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy(*by, "_bucket").agg(F.count("*").alias("_n")).select(
        *by, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return (
        cut.withColumn(name, F.row_number().over(inside))
        .join(before, [*by, "_bucket"])
        .withColumn(name, F.col(name) + F.col("_before"))
        .drop("_bucket", "_before")
    )


def trip_fixes(fixes: DataFrame) -> DataFrame:
    """Valid fixes with a time: ``point_id, device_id, trip_id, ts, lat, lon``."""
    kept = dedup_messages(fixes.select("fix_id", "device_id", "trip_id", "ts", "lat", "lon"))
    return kept.where(F.col("ts").isNotNull() & usable_position(F.col("lat"), F.col("lon"))).withColumnRenamed(
        "fix_id", "point_id"
    )


def trip_steps(fixes: DataFrame, by: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Consecutive valid fixes of each trip (ordered by ts, then id) with both positions.

    ``by.., point_id, prev_point_id, lat, lon, prev_lat, prev_lon``; the first
    fix of a trip has no row.
    """
    d = trip_fixes(fixes).withColumn("bucket", hour_bucket(F.col("ts")))
    place = F.struct("point_id", "lat", "lon")
    inside = Window.partitionBy(*by, "bucket").orderBy("ts", "point_id")
    ends = d.groupBy(*by, "bucket").agg(F.max_by(place, F.struct("ts", "point_id")).alias("end"))
    carried = ends.select(*by, "bucket", F.lag("end").over(Window.partitionBy(*by).orderBy("bucket")).alias("carried"))
    steps = (
        d.withColumn("prev", F.lag(place).over(inside))
        .join(carried, [*by, "bucket"])
        .withColumn("prev", F.coalesce("prev", "carried"))
    )
    return steps.where(F.col("prev").isNotNull()).select(
        *by,
        "point_id",
        "lat",
        "lon",
        F.col("prev.point_id").alias("prev_point_id"),
        F.col("prev.lat").alias("prev_lat"),
        F.col("prev.lon").alias("prev_lon"),
    )


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere by the haversine formula, which stays accurate for near points."""
    up, across = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    h = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def driver_key(name: Column) -> Column:
    """What makes two driver names the same: white space around them and case don't count."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def trip_session_report(fixes: DataFrame, alerts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Four figures per trip: ``device_id, trip_id, dtype, unit, value``.

    A session runs from the first to the last valid fix of a device's trip.
    ``Duration``, ``Distance`` (great circle between consecutive fixes),
    ``Fatigue_nb`` (alarms of the device in that time) and ``Driver_nb``
    (different drivers: the one at the wheel at the start, and all who took over).
    """
    trip = ["device_id", "trip_id"]
    sessions = trip_fixes(fixes).groupBy(*trip).agg(F.min("ts").alias("ts"), F.max("ts").alias("end_ts"))
    km = great_circle_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    driven = trip_steps(fixes, trip).groupBy(*trip).agg(F.sum(km).alias("km"))
    takeovers = shifts.dropDuplicates(["shift_id"]).select(
        "device_id", "ts", "shift_id", driver_key(F.col("driver_name")).alias("driver")
    )
    alarms = alerts.dropDuplicates(["alert_id"]).select("device_id", "ts", F.lit(None).cast("string").alias("driver"))
    # alarms and takeovers meet the sessions of their device and day
    day = F.lit(86400)
    days = F.sequence(F.floor(F.unix_seconds("ts") / day), F.floor(F.unix_seconds("end_ts") / day))
    open_ = sessions.select(*trip, F.col("ts").alias("start_ts"), "end_ts", F.explode(days).alias("day"))
    events = (
        alarms.withColumn("alarm", F.lit(1))
        .unionByName(takeovers.drop("shift_id").withColumn("alarm", F.lit(0)))
        .withColumn("day", F.floor(F.unix_seconds("ts") / day))
    )
    during = events.join(open_, ["device_id", "day"]).where(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
    first = as_of(sessions, takeovers, "device_id", "shift_id", "shift")
    # the last takeover up to the start is in force then; later ones add their drivers
    met = during.where((F.col("alarm") == 1) | (F.col("ts") > F.col("start_ts"))).select(*trip, "alarm", "driver")
    counts = met.unionByName(first.select(*trip, F.lit(0).alias("alarm"), F.col("shift.driver").alias("driver"))).groupBy(*trip).agg(
        F.sum("alarm").alias("alarms"), F.count_distinct("driver").alias("drivers")
    )
    seconds = (F.unix_micros("end_ts") - F.unix_micros("ts")) / F.lit(1e6)
    figures = (
        ("Duration", "second", seconds),
        ("Distance", "kilometer", F.coalesce("km", F.lit(0.0))),
        ("Fatigue_nb", "unit", F.col("alarms")),
        ("Driver_nb", "unit", F.col("drivers")),
    )
    rows = F.array(
        *[F.struct(F.lit(d).alias("dtype"), F.lit(u).alias("unit"), v.cast("double").alias("value")) for d, u, v in figures]
    )
    whole = sessions.join(driven, trip, "left").join(counts, trip)
    return whole.select(*trip, F.inline(rows))


def vehicle_event_map(fixes: DataFrame, alerts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Driver changes and fatigue alarms with a position: ``kind, event_id, device_id, ts, value, lat, lon``.

    An alarm with a position of its own keeps it. Every other event is where
    its vehicle's latest valid fix was; without an earlier fix the position is null.
    """
    nowhere = F.lit(None).cast("double")
    changes = shifts.dropDuplicates(["shift_id"]).select(
        F.lit("driver").alias("kind"), F.col("shift_id").alias("event_id"), "device_id", "ts",
        F.col("driver_name").alias("value"), nowhere.alias("lat"), nowhere.alias("lon"),
    )
    alarms = alerts.dropDuplicates(["alert_id"]).select(
        F.lit("fatigue").alias("kind"), F.col("alert_id").alias("event_id"), "device_id", "ts",
        F.col("level").cast("string").alias("value"), "lat", "lon",
    )
    events = changes.unionByName(alarms)
    placed = F.coalesce(finite(F.col("lat")) & finite(F.col("lon")), F.lit(False))
    known = clean_fixes(fixes).select("device_id", "ts", "point_id", "lat", "lon")
    found = as_of(events.where(~placed).drop("lat", "lon"), known, "device_id", "point_id", "fix")
    return events.where(placed).unionByName(found.select("*", "fix.lat", "fix.lon").drop("fix"))


def zone_visits(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per visit of a vehicle to a zone.

    A visit is an unbroken run of consecutive fixes of one trip inside the zone:
    ``zone_id, first_point_id, device_id, trip_id, entered_at, left_at, n_fixes``.
    Within a run, a fix's place in the trip and its place among the trip's fixes
    in the zone grow together, so their difference names the run.
    """
    trip = ["device_id", "trip_id"]
    inside = box_filter(numbered(trip_fixes(fixes), trip, "place"), zones)
    runs = numbered(inside, ["zone_id", *trip], "nth").groupBy("zone_id", *trip, (F.col("place") - F.col("nth")).alias("run"))
    return runs.agg(
        F.min_by("point_id", F.struct("ts", "point_id")).alias("first_point_id"),
        F.min("ts").alias("entered_at"),
        F.max("ts").alias("left_at"),
        F.count("*").alias("n_fixes"),
    ).select("zone_id", "first_point_id", *trip, "entered_at", "left_at", "n_fixes")
