"""Comma text outputs: labelled points, point measures, summaries and histograms.

Writers go through ``DataFrame.write`` so executors write their own part
files in parallel. Doubles are written in their shortest round-trip form, so
reading a file back gives the same values. A target folder that exists is an
error unless ``overwrite`` is set; nothing is ever appended silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header of the cluster summary files, in column order, and the summary
# column each name holds.
SUMMARY_HEADER = [
    ("lat", "lat"),
    ("lon", "lon"),
    ("extremLat", "extreme_lat"),
    ("extremLon", "extreme_lon"),
    ("averageSpeed", "avg_measure"),
    ("normalizedByLog", "log_scale"),
    ("normalizedByMinMax", "minmax_scale"),
    ("customScale", "step_scale"),
    ("north", "north"),
    ("south", "south"),
    ("east", "east"),
    ("west", "west"),
]


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_labeled_points(labelled: DataFrame, path: str, dims: int, overwrite: bool = False) -> None:
    """``coords..., measure, cluster_id`` per point, headerless comma text."""
    cols = [F.col("coords")[i].alias(f"c{i}") for i in range(dims)]
    labelled.select(*cols, "measure", "cluster_id").write.mode(_mode(overwrite)).csv(path)


def read_labeled_points(spark: SparkSession, path: str, dims: int) -> DataFrame:
    schema = ", ".join([f"c{i} double" for i in range(dims)] + ["measure double", "cluster_id long"])
    df = spark.read.csv(path, schema=schema)
    return df.select(
        F.array(*[F.col(f"c{i}") for i in range(dims)]).alias("coords"), "measure", "cluster_id"
    )


def write_geo_labeled_points(labelled: DataFrame, path: str, overwrite: bool = False) -> None:
    """``lat, lon, measure, cluster_id`` per point, headerless comma text."""
    labelled.select("lat", "lon", "measure", "cluster_id").write.mode(_mode(overwrite)).csv(path)


def write_point_measures(points: DataFrame, path: str, overwrite: bool = False) -> None:
    """``lat, lon, measure`` per point, headerless comma text."""
    points.select("lat", "lon", "measure").write.mode(_mode(overwrite)).csv(path)


def read_point_measures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema="lat double, lon double, measure double")


def _summary_frame(summary: DataFrame) -> DataFrame:
    return summary.select(*[F.col(ours).alias(theirs) for theirs, ours in SUMMARY_HEADER])


def write_cluster_summary(summary: DataFrame, path: str, overwrite: bool = False) -> None:
    """All summary rows as one headed CSV file (one part in ``path``).

    A summary has one short row per cluster, so a single output part stays
    small. Only the finished rows go to one task.
    """
    _summary_frame(summary).repartition(1).write.mode(_mode(overwrite)).csv(path, header=True)


def read_cluster_summary(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.csv(path, header=True, schema=", ".join(f"{t} double" for t, _ in SUMMARY_HEADER))
    return df.select(*[F.col(theirs).alias(ours) for theirs, ours in SUMMARY_HEADER])


def write_summary_bands(summary: DataFrame, path: str, overwrite: bool = False) -> None:
    """One headed CSV per non-empty band, in ``band=N`` folders; rows without a band go nowhere."""
    frame = summary.where(F.col("band").isNotNull()).select(
        *[F.col(ours).alias(theirs) for theirs, ours in SUMMARY_HEADER], "band"
    )
    frame.repartition("band").write.mode(_mode(overwrite)).partitionBy("band").csv(path, header=True)


def read_summary_bands(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join([f"{t} double" for t, _ in SUMMARY_HEADER] + ["band int"])
    df = spark.read.csv(path, header=True, schema=schema)
    return df.select(
        "band", F.col("lat"), F.col("lon"), F.col("averageSpeed").alias("avg_measure")
    )


def write_histogram(hist: DataFrame, path: str, overwrite: bool = False) -> None:
    """``lower, upper, n`` per bucket, headerless comma text."""
    hist.select("lower", "upper", "n").write.mode(_mode(overwrite)).csv(path)


def read_histogram(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema="lower double, upper double, n long")


def write_rejects(rejects: DataFrame, path: str, overwrite: bool = False) -> None:
    """Quarantine of rejected input lines with their reason (Parquet)."""
    rejects.write.mode(_mode(overwrite)).parquet(path)
