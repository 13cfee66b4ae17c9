"""End-to-end jobs: text in, clustering or histograms, files out.

Each job is a chain of the library's DataFrame functions and returns the main
result as a DataFrame, after writing its files under ``out_dir``:

* :func:`hotspot_report`: tracker exports -> labelled points, a per-cluster
  map summary and one summary file per speed band;
* :func:`cluster_csv_job`: numeric point files -> every point with its cluster;
* :func:`cluster_point_folder`: the same from a folder path, with a report per file;
* :func:`nearest_neighbor_histogram_job` / :func:`neighbor_count_histogram_job`:
  numeric point files -> histogram triples that guide ``eps`` and ``min_pts``;
* :func:`parameter_exploration_run`: tracker exports -> both histograms and the
  cluster counts at the chosen parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.operators import clustering, explore, summary
from densityscan.runtime import cut_lineage
from densityscan.settings import DbscanSettings
from densityscan.sources import sinks, traces, vectors
from densityscan.sources.lines import folder_files, read_lines

GPS_COORDS = ("lat", "lon")


def hotspot_report(
    lines: DataFrame,
    out_dir: str,
    eps: float = 8e-4,
    min_pts: int = 2,
    legacy: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """The GPS hotspot report of an export line table.

    Writes ``rejected`` (quarantined lines with reason), ``points`` (lat, lon,
    measure, cluster_id; no header), ``summary`` (one headed CSV) and
    ``bands/band=N`` (one headed CSV per non-empty speed band). Returns the
    summary rows with their band. ``legacy`` gives the legacy report layout:
    noise summarised as a cluster, extent axes swapped, zero radius at (0, 0).
    """
    settings = DbscanSettings(eps=eps, min_pts=min_pts)
    points, rejects = traces.read_geo_csv_with_rejects(lines)
    sinks.write_rejects(rejects, f"{out_dir}/rejected", overwrite)
    labelled = cut_lineage(clustering.dbscan(points, GPS_COORDS, settings))
    sinks.write_geo_labeled_points(labelled, f"{out_dir}/points", overwrite)
    rows = cut_lineage(summary.cluster_summary(labelled, legacy=legacy))
    sinks.write_cluster_summary(rows, f"{out_dir}/summary", overwrite)
    sinks.write_summary_bands(rows, f"{out_dir}/bands", overwrite)
    return rows


def report_labels(lines: DataFrame, eps: float = 8e-4, min_pts: int = 2) -> DataFrame:
    """Labelled points of the GPS report (no files written)."""
    points = traces.read_geo_csv(lines)
    return clustering.dbscan(points, GPS_COORDS, DbscanSettings(eps=eps, min_pts=min_pts))


def cluster_csv_job(
    lines: DataFrame,
    out_dir: str,
    eps: float = 22.0,
    min_pts: int = 129,
    border_as_noise: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Numeric point lines -> ``point_id, coords, measure, cluster_id``.

    Writes ``rejected`` (blank, ragged, non-numeric or non-finite lines with
    their reason) and ``points`` (coordinates, measure, cluster id; no header).
    """
    settings = DbscanSettings(eps=eps, min_pts=min_pts, border_as_noise=border_as_noise)
    points, rejects, d = vectors.read_points_csv_with_rejects(lines)
    sinks.write_rejects(rejects, f"{out_dir}/rejected", overwrite)
    labelled = clustering.dbscan(points, "coords", settings, dims=d)
    sinks.write_labeled_points(labelled, f"{out_dir}/points", d, overwrite)
    return labelled.select("point_id", "coords", "measure", "cluster_id")


def cluster_point_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    eps: float = 22.0,
    min_pts: int = 129,
    border_as_noise: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Cluster the points of all numeric files below ``folder`` together and report per file.

    Returns ``file_name, n_points, n_rejected, n_clustered, n_noise``, a row for
    every file that holds at least one line, with or without points. Writes what :func:`cluster_csv_job` writes.
    The dimension is that of most lines of the folder; a folder without any
    line that is not blank raises ``ValueError``.
    """
    settings = DbscanSettings(eps=eps, min_pts=min_pts, border_as_noise=border_as_noise)
    lines = cut_lineage(read_lines(spark, folder))
    points, rejects, d = vectors.read_points_csv_with_rejects(lines, keep=("file_name",))
    sinks.write_rejects(rejects, f"{out_dir}/rejected", overwrite)
    labelled = cut_lineage(clustering.dbscan(points, "coords", settings, dims=d))
    sinks.write_labeled_points(labelled, f"{out_dir}/points", d, overwrite)
    in_cluster = F.col("cluster_id") != 0
    counts = labelled.groupBy("file_name").agg(
        F.count("*").alias("n_points"), F.count_if(in_cluster).alias("n_clustered"), F.count_if(~in_cluster).alias("n_noise")
    )
    refused = rejects.groupBy("file_name").agg(F.count("*").alias("n_rejected"))
    names = folder_files(spark, folder).select("file_name")
    return (
        names.join(counts, "file_name", "left").join(refused, "file_name", "left")
        .fillna(0).select("file_name", "n_points", "n_rejected", "n_clustered", "n_noise")
    )


def nearest_neighbor_histogram_job(
    lines: DataFrame, out_dir: str, buckets: int = explore.DEFAULT_BUCKETS, overwrite: bool = False
) -> DataFrame:
    """Histogram of nearest-neighbour distances of numeric points; writes ``lower,upper,n``."""
    points, _, d = vectors.read_points_csv_with_rejects(lines)
    hist = explore.nearest_neighbor_histogram(points, "coords", buckets, dims=d)
    sinks.write_histogram(hist, f"{out_dir}/histogram", overwrite)
    return hist


def neighbor_count_histogram_job(
    lines: DataFrame,
    out_dir: str,
    eps: float = 22.0,
    buckets: int = explore.DEFAULT_BUCKETS,
    overwrite: bool = False,
) -> DataFrame:
    """Histogram of neighbour counts within ``eps`` of numeric points; writes ``lower,upper,n``."""
    points, _, d = vectors.read_points_csv_with_rejects(lines)
    hist = explore.neighbor_count_histogram(points, "coords", eps, buckets, dims=d)
    sinks.write_histogram(hist, f"{out_dir}/histogram", overwrite)
    return hist


def parameter_exploration_run(
    lines: DataFrame,
    out_dir: str,
    eps: float = 16e-4,
    min_pts: int = 6,
    buckets: int = explore.DEFAULT_BUCKETS,
    overwrite: bool = False,
) -> DataFrame:
    """Both parameter histograms of the GPS points, then cluster counts at ``eps``/``min_pts``.

    Returns ``kind, bucket, lower, upper, n`` with kinds ``nn``, ``count``,
    ``clusters``, ``clustered`` and ``noise``; writes both histograms.
    """
    settings = DbscanSettings(eps=eps, min_pts=min_pts)
    points = traces.read_geo_csv(lines)
    nn = explore.nearest_neighbor_histogram(points, GPS_COORDS, buckets)
    cnt = explore.neighbor_count_histogram(points, GPS_COORDS, eps, buckets)
    sinks.write_histogram(nn, f"{out_dir}/nn_histogram", overwrite)
    sinks.write_histogram(cnt, f"{out_dir}/count_histogram", overwrite)
    counts = clustering.cluster_counts(clustering.dbscan(points, GPS_COORDS, settings))
    totals = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("kind"), F.col(c).alias("n"))
                    for k, c in (("clusters", "n_clusters"), ("clustered", "n_clustered"), ("noise", "n_noise"))
                ]
            )
        ).alias("t")
    ).select(
        "t.kind",
        F.lit(None).cast("int").alias("bucket"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.col("t.n").cast("long").alias("n"),
    )
    return (
        nn.select(F.lit("nn").alias("kind"), "bucket", "lower", "upper", "n")
        .unionByName(cnt.select(F.lit("count").alias("kind"), "bucket", "lower", "upper", "n"))
        .unionByName(totals)
    )
