"""Catalog queries against their reference SQL, run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from densityscan.plans import catalog
from densityscan.plans import catalog_sql as sql

CASES = [
    ("clean_fixes", catalog.clean_fixes, sql.CLEAN_FIXES_SQL),
    ("dbscan", catalog.dbscan, sql.DBSCAN_SQL),
    ("dbscan_border_as_noise", catalog.dbscan_border_as_noise, sql.DBSCAN_BORDER_AS_NOISE_SQL),
    ("dbscan_manhattan", catalog.dbscan_manhattan, sql.DBSCAN_MANHATTAN_SQL),
    ("dbscan_chebyshev", catalog.dbscan_chebyshev, sql.DBSCAN_CHEBYSHEV_SQL),
    ("noise_points", catalog.noise_points, sql.NOISE_POINTS_SQL),
    ("clustered_points", catalog.clustered_points, sql.CLUSTERED_POINTS_SQL),
    ("cluster_counts", catalog.cluster_counts, sql.CLUSTER_COUNTS_SQL),
    ("cluster_size_distribution", catalog.cluster_size_distribution, sql.CLUSTER_SIZE_DISTRIBUTION_SQL),
    ("point_roles", catalog.point_roles, sql.POINT_ROLES_SQL),
    ("core_components", catalog.core_components, sql.CORE_COMPONENTS_SQL),
    ("neighbor_counts", catalog.neighbor_counts, sql.NEIGHBOR_COUNTS_SQL),
    ("isolated_points", catalog.isolated_points, sql.ISOLATED_POINTS_SQL),
    ("coincident_point_groups", catalog.coincident_point_groups, sql.COINCIDENT_POINT_GROUPS_SQL),
    ("neighbor_pairs", catalog.neighbor_pairs, sql.NEIGHBOR_PAIRS_SQL),
    ("radius_search", catalog.radius_search, sql.RADIUS_SEARCH_SQL),
    ("box_filter", catalog.box_filter, sql.BOX_FILTER_SQL),
    ("zone_point_counts", catalog.zone_point_counts, sql.ZONE_POINT_COUNTS_SQL),
    ("keep_points", catalog.keep_points, sql.KEEP_POINTS_SQL),
    ("late_fix_report", catalog.late_fix_report, sql.LATE_FIX_REPORT_SQL),
    ("euclidean_distance", catalog.euclidean_distance, sql.EUCLIDEAN_DISTANCE_SQL),
    ("pluggable_distance", catalog.pluggable_distance, sql.PLUGGABLE_DISTANCE_SQL),
    ("histogram", catalog.histogram, sql.HISTOGRAM_SQL),
    ("neighbor_count_histogram", catalog.neighbor_count_histogram, sql.NEIGHBOR_COUNT_HISTOGRAM_SQL),
    ("predict", catalog.predict, sql.PREDICT_SQL),
    ("predict_border_as_noise", catalog.predict_border_as_noise, sql.PREDICT_BORDER_AS_NOISE_SQL),
    ("model_train_and_score", catalog.model_train_and_score, sql.MODEL_TRAIN_AND_SCORE_SQL),
    ("daily_hotspots", catalog.daily_hotspots, sql.DAILY_HOTSPOTS_SQL),
    ("device_stop_clusters", catalog.device_stop_clusters, sql.DEVICE_STOP_CLUSTERS_SQL),
    ("fatigue_hotspots", catalog.fatigue_hotspots, sql.FATIGUE_HOTSPOTS_SQL),
    ("driver_hotspots", catalog.driver_hotspots, sql.DRIVER_HOTSPOTS_SQL),
    ("hotspot_zone_overlap", catalog.hotspot_zone_overlap, sql.HOTSPOT_ZONE_OVERLAP_SQL),
    ("trip_session_report", catalog.trip_session_report, sql.TRIP_SESSION_REPORT_SQL),
    ("vehicle_event_map", catalog.vehicle_event_map, sql.VEHICLE_EVENT_MAP_SQL),
    ("zone_visits", catalog.zone_visits, sql.ZONE_VISITS_SQL),
    ("cluster_settings_sweep", catalog.cluster_settings_sweep, sql.CLUSTER_SETTINGS_SWEEP_SQL),
]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    """Sort key: floats rounded coarsely so rows that differ in the last bits sort alike."""
    return tuple(
        (1, "nan") if isinstance(v, float) and math.isnan(v)
        else (1, round(v, 6)) if isinstance(v, float)
        else (0, "") if v is None
        else (1, v)
        for v in row
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-300)
    return a == b


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return folder, con


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, query, reference):
    folder, con = tables
    got_df = query(spark, folder)
    rel = con.sql(reference)
    assert got_df.columns == rel.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:5]
