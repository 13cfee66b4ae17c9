"""Ready-made analyses over a folder of telemetry tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
Parquet tables (``gps_fixes``, ``trace_lines``, ``vector_lines``,
``fatigue_alerts``, ``probe_points``, ``zones``, ``driver_shifts``,
``embeddings``), and returns a DataFrame. They fix the parameters of the
standard analyses; the functions they call take any parameters.

Jobs that write files put them in a fresh folder under the session's
checkpoint folder (shared storage on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.functions.ground import GROUND_METRES, surface_point
from densityscan.operators import clustering, explore, hierarchy, points as points_mod, spatial, summary
from densityscan.plans import fleet, jobs, model as model_mod, trips
from densityscan.runtime import scratch_path
from densityscan.settings import DbscanSettings
from densityscan.sources import fixes as fixes_mod, sinks, traces, vectors

GPS = ("lat", "lon")
DEFAULTS = DbscanSettings()  # eps 1e-4, min_pts 3, Euclidean, borders join
REPORT = DbscanSettings(eps=8e-4, min_pts=2)
VECTORS = DbscanSettings(eps=22.0, min_pts=129)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return fixes_mod.read_table(spark, folder, name)


def _valid(spark, folder) -> DataFrame:
    return fixes_mod.clean_fixes(_t(spark, folder, "gps_fixes"))


def _labels(spark, folder, settings=DEFAULTS) -> DataFrame:
    return clustering.dbscan(_valid(spark, folder), GPS, settings)


def _report_labels(spark, folder) -> DataFrame:
    return jobs.report_labels(_t(spark, folder, "trace_lines"), REPORT.eps, REPORT.min_pts)


def _report_summary(spark, folder, **kw) -> DataFrame:
    return summary.cluster_summary(_report_labels(spark, folder), **kw)


def _vector_points(spark, folder):
    pts, _, d = vectors.read_points_csv_with_rejects(_t(spark, folder, "vector_lines"))
    return pts, d


# ------------------------------------------------------------------ sources


def clean_fixes(spark, folder):
    return _valid(spark, folder)


def fix_rejections(spark, folder):
    return fixes_mod.fix_rejections(_t(spark, folder, "gps_fixes"))


def read_points_csv(spark, folder):
    return _vector_points(spark, folder)[0]


def read_geo_csv(spark, folder):
    return traces.read_geo_csv(_t(spark, folder, "trace_lines"))


def read_geo3_csv(spark, folder):
    return traces.read_geo3_csv(_t(spark, folder, "trace_lines"), "rpm")


def ingest_trace_exports(spark, folder):
    ingested = traces.ingest_trace_exports(_t(spark, folder, "trace_lines"))
    out = scratch_path(spark, "ingest")
    traces.write_ingested(ingested, f"{out}/fixes", f"{out}/quarantine")
    return ingested


def export_quality_report(spark, folder):
    return traces.export_quality_report(_t(spark, folder, "trace_lines"))


# ------------------------------------------------------------------ sinks


def write_labeled_points(spark, folder):
    pts, d = _vector_points(spark, folder)
    labelled = clustering.dbscan(pts, "coords", VECTORS, dims=d)
    path = scratch_path(spark, "labeled")
    sinks.write_labeled_points(labelled, path, d)
    return sinks.read_labeled_points(spark, path, d)


def write_point_measures(spark, folder):
    path = scratch_path(spark, "measures")
    sinks.write_point_measures(read_geo_csv(spark, folder), path)
    return sinks.read_point_measures(spark, path)


def write_cluster_summary(spark, folder):
    path = scratch_path(spark, "summary")
    sinks.write_cluster_summary(_report_summary(spark, folder), path)
    return sinks.read_cluster_summary(spark, path)


def write_summary_bands(spark, folder):
    path = scratch_path(spark, "bands")
    sinks.write_summary_bands(_report_summary(spark, folder), path)
    return sinks.read_summary_bands(spark, path)


def write_histogram(spark, folder):
    out = scratch_path(spark, "nnhist")
    jobs.nearest_neighbor_histogram_job(_t(spark, folder, "vector_lines"), out)
    return sinks.read_histogram(spark, f"{out}/histogram")


# ------------------------------------------------------------------ jobs


def hotspot_report(spark, folder):
    return jobs.hotspot_report(_t(spark, folder, "trace_lines"), scratch_path(spark, "report"))


def hotspot_report_legacy(spark, folder):
    return jobs.hotspot_report(_t(spark, folder, "trace_lines"), scratch_path(spark, "report"), legacy=True)


def cluster_csv_job(spark, folder):
    return jobs.cluster_csv_job(_t(spark, folder, "vector_lines"), scratch_path(spark, "clusters"))


def nearest_neighbor_histogram_job(spark, folder):
    return jobs.nearest_neighbor_histogram_job(_t(spark, folder, "vector_lines"), scratch_path(spark, "nnhist"))


def neighbor_count_histogram_job(spark, folder):
    return jobs.neighbor_count_histogram_job(_t(spark, folder, "vector_lines"), scratch_path(spark, "cnthist"))


def parameter_exploration_run(spark, folder):
    return jobs.parameter_exploration_run(_t(spark, folder, "trace_lines"), scratch_path(spark, "explore"))


def fleet_hotspot_report(spark, folder):
    return fleet.fleet_hotspot_report(_t(spark, folder, "gps_fixes"), scratch_path(spark, "fleet"))


def model_train_and_score(spark, folder):
    path = scratch_path(spark, "model")
    model_mod.train(_valid(spark, folder), DEFAULTS).save(path)
    loaded = model_mod.DbscanModel.load(spark, path)
    return loaded.predict(_t(spark, folder, "probe_points"))


def fix_table_upsert(spark, folder):
    return fleet.fix_table_upsert(_t(spark, folder, "gps_fixes"), scratch_path(spark, "fixtable"))


def vector_model_train_and_score(spark, folder):
    """Train on all numeric point files but the newest by name, and score that one's points."""
    lines = _t(spark, folder, "vector_lines")
    d = vectors.majority_dimension(lines)
    newest = F.col("file_name") == F.lit(lines.agg(F.max("file_name")).first()[0])
    path = scratch_path(spark, "vector-model")
    model_mod.train(vectors.read_points_csv(lines.where(~newest), d), VECTORS, "coords", dims=d).save(path)
    loaded = model_mod.DbscanModel.load(spark, path)
    return loaded.predict(vectors.read_points_csv(lines.where(newest), d), query_id="point_id")


def custom_distance_model(spark, folder):
    """Cluster fixes by metres on the ground and score every probe location with the reloaded model."""
    here = surface_point(F.col("lat"), F.col("lon")).alias("here")
    path = scratch_path(spark, "ground-model")
    settings = DbscanSettings(eps=11.0, min_pts=3, metric=GROUND_METRES)
    model_mod.train(_valid(spark, folder).select("point_id", here, "measure"), settings, "here", dims=3).save(path)
    loaded = model_mod.DbscanModel.load(spark, path, GROUND_METRES)
    return loaded.predict(_t(spark, folder, "probe_points").select("probe_id", here))


# ------------------------------------------------------------------ points and joins


def prepare_points(spark, folder):
    pts, d = _vector_points(spark, folder)
    return points_mod.prepare_points(pts, "coords", d)


def dataset_bounds(spark, folder):
    return points_mod.dataset_bounds(read_points_csv(spark, folder))


def noise_points(spark, folder):
    return clustering.noise_points(_labels(spark, folder)).select("point_id", "lat", "lon")


def clustered_points(spark, folder):
    return clustering.clustered_points(_labels(spark, folder)).select("point_id", "lat", "lon", "cluster_id")


def radius_search(spark, folder):
    from densityscan.operators.neighbors import radius_search as rs

    return rs(_t(spark, folder, "probe_points"), _valid(spark, folder), 8e-4)


def box_filter(spark, folder):
    return spatial.box_filter(_valid(spark, folder), _t(spark, folder, "zones")).select("zone_id", "point_id")


def zone_point_counts(spark, folder):
    return spatial.zone_point_counts(_valid(spark, folder), _t(spark, folder, "zones"))


def neighbor_pairs(spark, folder):
    from densityscan.operators.neighbors import neighbor_pairs as np_

    alerts = fixes_mod.alert_points(_t(spark, folder, "fatigue_alerts"))
    return np_(alerts, GPS, DEFAULTS.eps)


def isolated_points(spark, folder):
    v = _valid(spark, folder)
    counts = explore.neighbor_counts(v, GPS, DEFAULTS.eps)
    return explore.isolated_points(counts).join(v, "point_id").select("point_id", "lat", "lon")


def keep_points(spark, folder):
    alerts = _t(spark, folder, "fatigue_alerts").where(F.col("level") == 3)
    return spatial.keep_points(_valid(spark, folder), alerts, "device_id").select("point_id", "device_id")


def coincident_point_groups(spark, folder):
    return points_mod.coincident_point_groups(_valid(spark, folder))


# ------------------------------------------------------------------ exploration


def neighbor_counts(spark, folder):
    return explore.neighbor_counts(_valid(spark, folder), GPS, DEFAULTS.eps)


def nearest_neighbor_distances(spark, folder):
    return explore.nearest_neighbor_distances(_valid(spark, folder), GPS)


def histogram(spark, folder):
    return explore.histogram(_valid(spark, folder), "measure", 16)


def nearest_neighbor_histogram(spark, folder):
    return explore.nearest_neighbor_histogram(_valid(spark, folder), GPS, 16)


def neighbor_count_histogram(spark, folder):
    return explore.neighbor_count_histogram(_valid(spark, folder), GPS, DEFAULTS.eps, 16)


def k_distance_histogram(spark, folder):
    return explore.k_distance_histogram(_valid(spark, folder), GPS, DEFAULTS.min_pts - 1, 16)


def approx_nn_distance_quantiles(spark, folder):
    nn = explore.nearest_neighbor_distances(_valid(spark, folder), GPS)
    return explore.approx_quantiles(nn, "nn_distance", [0.5, 0.9, 0.95, 0.99], 0.001)


def approx_occupied_cells(spark, folder):
    return spatial_cells(_valid(spark, folder))


def spatial_cells(points: DataFrame, cell: float = 0.001) -> DataFrame:
    from densityscan.operators.sketches import occupied_cells

    return occupied_cells(points, cell)


def embedding_nearest_neighbors(spark, folder):
    pts, d = fixes_mod.embedding_points(_t(spark, folder, "embeddings"))
    nn = explore.kth_neighbor_distance(pts, "coords", 1, dims=d, with_neighbor_id=True)
    return nn.select(F.col("point_id").alias("vec_id"), "nn_id", F.col("distance").alias("nn_distance"))


def density_tiles(spark, folder):
    t = spatial.density_tiles(_valid(spark, folder), GPS, eps=1e-4, threshold=50_000, levels=10, parts=2)
    return t.select(
        "level",
        F.col("lower")[0].alias("min_lat"),
        F.col("lower")[1].alias("min_lon"),
        F.col("upper")[0].alias("max_lat"),
        F.col("upper")[1].alias("max_lon"),
        "n_points",
    )


def assign_tiles(spark, folder):
    t = spatial.density_tiles(_valid(spark, folder), GPS, eps=1e-4, threshold=50_000, levels=10, parts=2, assign=True)
    return t.select(
        "point_id",
        F.col("lower")[0].alias("min_lat"),
        F.col("lower")[1].alias("min_lon"),
        F.col("upper")[0].alias("max_lat"),
        F.col("upper")[1].alias("max_lon"),
    )


def vector_density_tiles(spark, folder):
    pts, d = _vector_points(spark, folder)
    return spatial.density_tiles(pts, "coords", eps=22.0, threshold=50_000, levels=10, parts=2, dims=d).select(
        "lower", "upper", "level", "n_points"
    )


# ------------------------------------------------------------------ clustering


def dbscan(spark, folder):
    return _labels(spark, folder).select("point_id", "lat", "lon", "measure", "cluster_id")


def dbscan_border_as_noise(spark, folder):
    return _labels(spark, folder, DEFAULTS.with_border_as_noise()).select("point_id", "cluster_id")


def dbscan_manhattan(spark, folder):
    return _labels(spark, folder, DEFAULTS.with_metric("manhattan")).select("point_id", "cluster_id")


def dbscan_chebyshev(spark, folder):
    return _labels(spark, folder, DEFAULTS.with_metric("chebyshev")).select("point_id", "cluster_id")


def dbscan_canberra(spark, folder):
    alerts = fixes_mod.alert_points(_t(spark, folder, "fatigue_alerts"))
    s = DbscanSettings(eps=2e-5, min_pts=3, metric="canberra")
    return clustering.dbscan(alerts, GPS, s).select("point_id", "cluster_id")


def dbscan_vectors(spark, folder):
    pts, d = _vector_points(spark, folder)
    return clustering.dbscan(pts, "coords", VECTORS, dims=d).select("point_id", "cluster_id")


def dbscan_embeddings(spark, folder):
    pts, d = fixes_mod.embedding_points(_t(spark, folder, "embeddings"))
    return clustering.dbscan(pts, "coords", DbscanSettings(eps=1.12, min_pts=4), dims=d).select(
        "point_id", "cluster_id"
    )


def point_roles(spark, folder):
    return clustering.point_roles(_valid(spark, folder), GPS, DEFAULTS)


def core_components(spark, folder):
    return clustering.core_components(_valid(spark, folder), GPS, DEFAULTS)


def density_hierarchy(spark, folder):
    """Stores when each fix becomes core and when its component is absorbed; ``hierarchy.components_at`` cuts the table."""
    target = scratch_path(spark, "density-hierarchy")
    hierarchy.density_hierarchy(_valid(spark, folder), GPS, DEFAULTS.min_pts).write.parquet(target)
    return spark.read.parquet(target)


def cluster_counts(spark, folder):
    return clustering.cluster_counts(_labels(spark, folder))


def cluster_size_distribution(spark, folder):
    return clustering.cluster_size_distribution(_labels(spark, folder))


def predict(spark, folder):
    m = model_mod.train(_valid(spark, folder), DEFAULTS)
    return m.predict(_t(spark, folder, "probe_points"))


def predict_border_as_noise(spark, folder):
    m = model_mod.train(_valid(spark, folder), DEFAULTS.with_border_as_noise())
    return m.predict(_t(spark, folder, "probe_points"))


def cluster_settings_sweep(spark, folder):
    """Clusters, roles and largest cluster of the valid fixes under nine combinations of settings."""
    choices = [DEFAULTS.with_eps(e).with_min_pts(m) for e in (1e-4, 8e-4, 16e-4) for m in (2, 3, 6)]
    return clustering.compare_settings(_valid(spark, folder), GPS, choices)


def trace_fix_dbscan(spark, folder):
    """Cluster the fixes of the tracker exports, cleaned like decoded messages."""
    points = traces.trace_points(traces.ingest_trace_exports(_t(spark, folder, "trace_lines")))
    return clustering.dbscan(points, GPS, DEFAULTS)


def approx_dbscan(spark, folder):
    from densityscan.operators.approx import approx_dbscan as ad

    return ad(_valid(spark, folder), GPS, DEFAULTS, rho=0.001).select("point_id", "cluster_id")


# ------------------------------------------------------------------ report parts


def measure_range(spark, folder):
    return summary.measure_range(read_geo_csv(spark, folder))


def cluster_centroids(spark, folder):
    return summary.cluster_centroids(_report_labels(spark, folder))


def cluster_extremes(spark, folder):
    return summary.cluster_extremes(_report_labels(spark, folder))


def cluster_measure_offsets(spark, folder):
    return summary.cluster_measure_offsets(_report_labels(spark, folder))


def cluster_summary(spark, folder):
    return _report_summary(spark, folder, with_band=False)


def minmax_scale(spark, folder):
    return _report_summary(spark, folder).select("cluster_id", "avg_measure", "minmax_scale")


def step_scale(spark, folder):
    return _report_summary(spark, folder).select("cluster_id", "avg_measure", "step_scale")


def log_scale(spark, folder):
    return _report_summary(spark, folder).select("cluster_id", "log_scale")


def log_scale_formula(spark, folder):
    return _report_summary(spark, folder, log_formula=True).select("cluster_id", "avg_measure", "log_scale")


def cluster_extent(spark, folder):
    return _report_summary(spark, folder).select("cluster_id", "north", "south", "east", "west")


def measure_band(spark, folder):
    return _report_summary(spark, folder).select("cluster_id", "avg_measure", "band")


def band_counts(spark, folder):
    return summary.band_counts(_report_summary(spark, folder))


# ------------------------------------------------------------------ trips and fleet


def euclidean_distance(spark, folder):
    return fleet.step_lengths(_t(spark, folder, "gps_fixes"))


def pluggable_distance(spark, folder):
    return fleet.step_metrics(_t(spark, folder, "gps_fixes"))


def trip_session_report(spark, folder):
    names = ("gps_fixes", "fatigue_alerts", "driver_shifts")
    return trips.trip_session_report(*[_t(spark, folder, name) for name in names])


def vehicle_event_map(spark, folder):
    names = ("gps_fixes", "fatigue_alerts", "driver_shifts")
    return trips.vehicle_event_map(*[_t(spark, folder, name) for name in names])


def zone_visits(spark, folder):
    return trips.zone_visits(_t(spark, folder, "gps_fixes"), _t(spark, folder, "zones"))


def daily_hotspots(spark, folder):
    return fleet.daily_hotspots(_t(spark, folder, "gps_fixes"))


def device_stop_clusters(spark, folder):
    return fleet.device_stop_clusters(_t(spark, folder, "gps_fixes"))


def fatigue_hotspots(spark, folder):
    alerts = fixes_mod.alert_points(_t(spark, folder, "fatigue_alerts"))
    return fleet.fatigue_hotspots(alerts)


def driver_hotspots(spark, folder):
    return fleet.driver_hotspots(_t(spark, folder, "gps_fixes"), _t(spark, folder, "driver_shifts"))


def hotspot_zone_overlap(spark, folder):
    return fleet.hotspot_zone_overlap(_t(spark, folder, "gps_fixes"), _t(spark, folder, "zones"))


def hotspot_changes_between_weeks(spark, folder):
    return fleet.hotspot_changes_between_weeks(_t(spark, folder, "gps_fixes"))


def late_fix_report(spark, folder):
    return fleet.late_fix_report(_t(spark, folder, "gps_fixes"))


def incremental_dbscan(spark, folder):
    """Cluster all valid fixes but the last UTC day, then add that day incrementally."""
    from densityscan.operators.incremental import add_points, initial_state

    v = _valid(spark, folder)
    day = fixes_mod.utc_day(F.col("ts"))
    last = v.agg(F.max(day)).first()[0]
    new_day = day == F.lit(last)
    before = v.where(F.col("ts").isNull() | ~new_day)
    state = initial_state(before, GPS, DEFAULTS)
    state = add_points(state, v.where(new_day), GPS)
    return state.label(v.select("point_id", "lat", "lon"), GPS).select("point_id", "cluster_id")
