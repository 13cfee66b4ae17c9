"""Decoded tracker tables turned into point tables.

Tracker messages are resent, arrive without a position, report (0, 0) or
nonsense speeds. :func:`clean_fixes` keeps one row per message with a usable
position and a plausible speed as the measure; every other table of this
module follows the same idea for its own source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Speeds outside this range (km/h) are treated as missing.
MAX_SPEED_KMH = 250.0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def usable_position(lat: Column, lon: Column) -> Column:
    """Both coordinates finite, in range, and not the (0, 0) placeholder."""
    return (
        finite(lat)
        & finite(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0) & (lon == 0))
    )


def clean_speed(speed: Column) -> Column:
    """Speed when finite and within 0..250 km/h, else null."""
    return F.when(finite(speed) & speed.between(0.0, MAX_SPEED_KMH), speed)


def dedup_messages(fixes: DataFrame) -> DataFrame:
    """One row per ``fix_id``; resent messages are exact copies, so any copy will do."""
    return fixes.dropDuplicates(["fix_id"])


def clean_fixes(fixes: DataFrame) -> DataFrame:
    """Valid fixes: ``point_id, device_id, ts, lat, lon, measure``.

    One row per distinct ``fix_id`` with a usable position; the measure is the
    cleaned speed. Swapped coordinates that are still in range are kept; they
    cannot be told apart from real positions row by row.
    """
    d = dedup_messages(
        fixes.select("fix_id", "device_id", "ts", "lat", "lon", "speed")
    )
    return d.where(usable_position(F.col("lat"), F.col("lon"))).select(
        F.col("fix_id").alias("point_id"),
        "device_id",
        "ts",
        "lat",
        "lon",
        clean_speed(F.col("speed")).alias("measure"),
    )


def fix_rejections(fixes: DataFrame) -> DataFrame:
    """Why rows of ``gps_fixes`` did not become points: one row per reason with a count.

    Reasons, first match wins: ``duplicate`` (a resent copy beyond the first),
    ``no_position``, ``zero_position``, ``out_of_range``; and ``bad_speed``
    counts kept points whose speed was nulled.
    """
    lat, lon, speed = F.col("lat"), F.col("lon"), F.col("speed")
    per_id = fixes.groupBy("fix_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("lat").alias("lat"),
        F.first("lon").alias("lon"),
        F.first("speed").alias("speed"),
    )
    reason = (
        F.when(~finite(lat) | ~finite(lon), F.lit("no_position"))
        .when((lat == 0) & (lon == 0), F.lit("zero_position"))
        .when(~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)), F.lit("out_of_range"))
    )
    rows = per_id.select(
        F.col("copies") - 1,
        reason.alias("reason"),
        (reason.isNull() & speed.isNotNull() & clean_speed(speed).isNull()).alias("bad_speed"),
        (reason.isNull() & speed.isNull()).alias("no_speed"),
    ).toDF("extra", "reason", "bad_speed", "no_speed")
    return rows.agg(
        F.sum("extra").alias("duplicate"),
        F.count_if(F.col("reason") == "no_position").alias("no_position"),
        F.count_if(F.col("reason") == "zero_position").alias("zero_position"),
        F.count_if(F.col("reason") == "out_of_range").alias("out_of_range"),
        F.count_if(F.col("bad_speed")).alias("bad_speed"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("n_rows"))
                    for r in ("duplicate", "no_position", "zero_position", "out_of_range", "bad_speed")
                ]
            )
        ).alias("r")
    ).select("r.*")


def alert_points(alerts: DataFrame) -> DataFrame:
    """Fatigue alerts with a finite position, one per ``alert_id``; level 1-3 as the measure."""
    d = alerts.dropDuplicates(["alert_id"])
    lvl = F.col("level")
    return d.where(finite(F.col("lat")) & finite(F.col("lon"))).select(
        F.col("alert_id").alias("point_id"),
        "device_id",
        "ts",
        "lat",
        "lon",
        F.when(lvl.between(1, 3), lvl.cast("double")).alias("measure"),
    )


def embedding_points(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Embedding rows as points with ``coords ARRAY<DOUBLE>``, and their dimension.

    Vectors with a null, a non-finite element or an uncommon length are left
    out; the common length is the most frequent one (a tiny aggregate).
    """
    v = embeddings.select(
        F.col("vec_id").alias("point_id"),
        F.transform("embedding", lambda x: x.cast("double")).alias("coords"),
    ).where(F.col("coords").isNotNull())
    ok = F.forall("coords", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    v = v.where(ok).withColumn("_n", F.size("coords"))
    top = v.groupBy("_n").count().orderBy(F.desc("count"), F.asc("_n")).first()
    if top is None:
        return v.drop("_n"), 1
    dims = int(top["_n"])
    return v.where(F.col("_n") == dims).drop("_n"), dims
