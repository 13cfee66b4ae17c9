"""Reference SQL (DuckDB dialect) for the catalog queries, over the same tables as views.

Each constant states what the catalog query of the same name returns, written
independently of the Spark plan: distance joins are plain band joins, and
clusters come from a recursive label propagation instead of star contraction,
so the two cannot share a bug. They are for testing on small data; a band
join over all pairs does not scale.
"""

from __future__ import annotations

# Valid fixes: one row per fix_id with a usable position; speed 0..250 as the measure.
VALID_FIXES_SQL = """
SELECT fix_id AS point_id, device_id, ts, lat, lon,
       CASE WHEN isfinite(speed) AND speed BETWEEN 0 AND 250 THEN speed END AS measure
FROM (SELECT DISTINCT ON (fix_id) * FROM gps_fixes ORDER BY fix_id)
WHERE isfinite(lat) AND isfinite(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND NOT (lat = 0 AND lon = 0)
"""

_DIST = {
    "euclidean": "sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon))",
    "manhattan": "abs(a.lat - b.lat) + abs(a.lon - b.lon)",
    "chebyshev": "greatest(abs(a.lat - b.lat), abs(a.lon - b.lon))",
}


def _band(eps: float) -> str:
    return (
        f"b.lat BETWEEN a.lat - {eps!r} AND a.lat + {eps!r} "
        f"AND b.lon BETWEEN a.lon - {eps!r} AND a.lon + {eps!r}"
    )


def dbscan_sql(
    points: str, eps: float, min_pts: int, metric: str = "euclidean", border_as_noise: bool = False,
    group: str | None = None,
) -> str:
    """DBSCAN labels ``point_id, lat, lon, measure, cluster_id`` of the points query ``points``.

    With ``group`` only points with equal values of that column are neighbours.
    """
    border = "0" if border_as_noise else "border.cid"
    same_group = f" AND a.{group} = b.{group}" if group else ""
    return f"""
WITH RECURSIVE pts AS ({points}),
nb AS (SELECT a.point_id AS a, b.point_id AS b FROM pts a JOIN pts b
       ON {_band(eps)} AND {_DIST[metric]} <= {eps!r}{same_group}),
cnt AS (SELECT a AS point_id, count(*) AS n FROM nb GROUP BY a),
core AS (SELECT point_id FROM cnt WHERE n >= {min_pts}),
cedge AS (SELECT nb.a, nb.b FROM nb JOIN core c1 ON nb.a = c1.point_id JOIN core c2 ON nb.b = c2.point_id),
lab(node, lbl) USING KEY (node) AS (
  SELECT point_id, point_id FROM core
  UNION
  (SELECT e.b AS node, min(l.lbl) AS lbl FROM lab l JOIN cedge e ON l.node = e.a
   LEFT JOIN recurring.lab r ON r.node = e.b
   GROUP BY e.b, r.lbl HAVING min(l.lbl) < coalesce(r.lbl, 9223372036854775807))
),
border AS (SELECT nb.a AS point_id, min(lab.lbl) + 1 AS cid FROM nb JOIN lab ON nb.b = lab.node
           WHERE nb.a NOT IN (SELECT point_id FROM core) GROUP BY nb.a)
SELECT v.*,
       CAST(CASE WHEN lab.lbl IS NOT NULL THEN lab.lbl + 1 WHEN border.cid IS NOT NULL THEN {border} ELSE 0 END AS BIGINT) AS cluster_id,
       CAST(coalesce(cnt.n, 1) AS BIGINT) AS n_neighbors, lab.lbl IS NOT NULL AS is_core,
       lab.lbl IS NULL AND border.cid IS NOT NULL AS is_border
FROM pts v LEFT JOIN lab ON lab.node = v.point_id LEFT JOIN border ON border.point_id = v.point_id
LEFT JOIN cnt ON cnt.point_id = v.point_id
"""


_LABELS = dbscan_sql(VALID_FIXES_SQL, 1e-4, 3)

CLEAN_FIXES_SQL = VALID_FIXES_SQL

DBSCAN_SQL = f"SELECT point_id, lat, lon, measure, cluster_id FROM ({_LABELS})"

DBSCAN_BORDER_AS_NOISE_SQL = (
    f"SELECT point_id, cluster_id FROM ({dbscan_sql(VALID_FIXES_SQL, 1e-4, 3, border_as_noise=True)})"
)

DBSCAN_MANHATTAN_SQL = f"SELECT point_id, cluster_id FROM ({dbscan_sql(VALID_FIXES_SQL, 1e-4, 3, 'manhattan')})"

DBSCAN_CHEBYSHEV_SQL = f"SELECT point_id, cluster_id FROM ({dbscan_sql(VALID_FIXES_SQL, 1e-4, 3, 'chebyshev')})"

NOISE_POINTS_SQL = f"SELECT point_id, lat, lon FROM ({_LABELS}) WHERE cluster_id = 0"

CLUSTERED_POINTS_SQL = f"SELECT point_id, lat, lon, cluster_id FROM ({_LABELS}) WHERE cluster_id <> 0"

CLUSTER_COUNTS_SQL = f"""
SELECT count(DISTINCT cluster_id) FILTER (WHERE cluster_id <> 0) AS n_clusters,
       count(*) FILTER (WHERE cluster_id <> 0) AS n_clustered,
       count(*) FILTER (WHERE cluster_id = 0) AS n_noise
FROM ({_LABELS})
"""

CLUSTER_SIZE_DISTRIBUTION_SQL = f"""
SELECT n_points, count(*) AS n_clusters FROM (
  SELECT cluster_id, count(*) AS n_points FROM ({_LABELS}) WHERE cluster_id <> 0 GROUP BY cluster_id
) GROUP BY n_points
"""

POINT_ROLES_SQL = f"""
SELECT point_id, n_neighbors,
       CASE WHEN is_core THEN 'core' WHEN is_border THEN 'border' ELSE 'noise' END AS role
FROM ({_LABELS})
"""

CORE_COMPONENTS_SQL = f"SELECT point_id, cluster_id AS component_id FROM ({_LABELS}) WHERE is_core"

NEIGHBOR_COUNTS_SQL = f"SELECT point_id, n_neighbors FROM ({_LABELS})"

ISOLATED_POINTS_SQL = f"SELECT point_id, lat, lon FROM ({_LABELS}) WHERE n_neighbors = 1"

COINCIDENT_POINT_GROUPS_SQL = f"""
SELECT lat, lon, count(*) AS weight, min(point_id) AS min_point_id FROM ({VALID_FIXES_SQL}) GROUP BY lat, lon
"""

# Fatigue alerts with a finite position, one per alert_id.
ALERT_POINTS_SQL = """
SELECT alert_id AS point_id, device_id, ts, lat, lon,
       CASE WHEN level BETWEEN 1 AND 3 THEN CAST(level AS DOUBLE) END AS measure
FROM (SELECT DISTINCT ON (alert_id) * FROM fatigue_alerts ORDER BY alert_id)
WHERE isfinite(lat) AND isfinite(lon)
"""

NEIGHBOR_PAIRS_SQL = f"""
WITH a AS ({ALERT_POINTS_SQL})
SELECT a.point_id AS id_a, b.point_id AS id_b, {_DIST['euclidean']} AS distance
FROM a JOIN a AS b ON a.point_id < b.point_id AND {_band(1e-4)} AND {_DIST['euclidean']} <= 1e-4
"""

RADIUS_SEARCH_SQL = f"""
WITH b AS ({VALID_FIXES_SQL})
SELECT a.probe_id, b.point_id, {_DIST['euclidean']} AS distance
FROM probe_points a JOIN b ON {_band(8e-4)} AND {_DIST['euclidean']} <= 8e-4
"""

BOX_FILTER_SQL = f"""
SELECT z.zone_id, v.point_id FROM ({VALID_FIXES_SQL}) v JOIN zones z
  ON z.min_lat <= v.lat AND z.min_lon <= v.lon
 AND CASE WHEN z.upper_closed THEN v.lat <= z.max_lat AND v.lon <= z.max_lon
          ELSE v.lat < z.max_lat AND v.lon < z.max_lon END
"""

ZONE_POINT_COUNTS_SQL = f"""
SELECT z.zone_id, z.zone_name, count(DISTINCT i.point_id) AS n_points, count(DISTINCT v.device_id) AS n_devices
FROM zones z LEFT JOIN ({BOX_FILTER_SQL}) i ON i.zone_id = z.zone_id
LEFT JOIN ({VALID_FIXES_SQL}) v ON v.point_id = i.point_id
GROUP BY z.zone_id, z.zone_name
"""

KEEP_POINTS_SQL = f"""
SELECT point_id, device_id FROM ({VALID_FIXES_SQL})
WHERE device_id IN (SELECT device_id FROM fatigue_alerts WHERE level = 3)
"""

LATE_FIX_REPORT_SQL = """
SELECT device_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_fixes,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600) AS n_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM (SELECT DISTINCT ON (fix_id) * FROM gps_fixes ORDER BY fix_id)
WHERE ts IS NOT NULL GROUP BY ALL
"""

_STEPS = f"""
SELECT point_id, lat AS b_lat, lon AS b_lon,
       lag(point_id) OVER w AS prev_point_id, lag(lat) OVER w AS a_lat, lag(lon) OVER w AS a_lon
FROM (SELECT fix_id AS point_id, trip_id, ts, lat, lon
      FROM (SELECT DISTINCT ON (fix_id) * FROM gps_fixes ORDER BY fix_id)
      WHERE ts IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND lat BETWEEN -90 AND 90
        AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0))
WINDOW w AS (PARTITION BY trip_id ORDER BY ts, point_id)
"""

EUCLIDEAN_DISTANCE_SQL = f"""
SELECT point_id, prev_point_id,
       sqrt((a_lat - b_lat) * (a_lat - b_lat) + (a_lon - b_lon) * (a_lon - b_lon)) AS distance
FROM ({_STEPS}) WHERE prev_point_id IS NOT NULL
"""

PLUGGABLE_DISTANCE_SQL = f"""
SELECT point_id,
       sqrt((a_lat - b_lat) * (a_lat - b_lat) + (a_lon - b_lon) * (a_lon - b_lon)) AS euclidean,
       abs(a_lat - b_lat) + abs(a_lon - b_lon) AS manhattan,
       greatest(abs(a_lat - b_lat), abs(a_lon - b_lon)) AS chebyshev,
       CASE WHEN abs(a_lat) + abs(b_lat) = 0 THEN 0 ELSE abs(a_lat - b_lat) / (abs(a_lat) + abs(b_lat)) END
     + CASE WHEN abs(a_lon) + abs(b_lon) = 0 THEN 0 ELSE abs(a_lon - b_lon) / (abs(a_lon) + abs(b_lon)) END AS canberra
FROM ({_STEPS}) WHERE prev_point_id IS NOT NULL
"""


def histogram_sql(values: str, buckets: int = 16) -> str:
    """Equal-width histogram ``bucket, lower, upper, n`` of the single-column query ``values`` (column x)."""
    last = buckets - 1
    return f"""
WITH v AS (SELECT x FROM ({values}) WHERE x IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
e AS (SELECT CAST(i AS INTEGER) AS bucket, lo + (i * (hi - lo)) / {buckets} AS lower,
             CASE WHEN i = {last} THEN hi ELSE lo + ((i + 1) * (hi - lo)) / {buckets} END AS upper
      FROM s, range({buckets}) t(i) WHERE lo < hi)
SELECT e.bucket, e.lower, e.upper, count(v.x) AS n
FROM e LEFT JOIN v ON e.lower <= v.x AND (v.x < e.upper OR e.bucket = {last})
GROUP BY ALL
UNION ALL
SELECT 0, lo, hi, n FROM s WHERE lo = hi
"""


HISTOGRAM_SQL = histogram_sql(f"SELECT measure AS x FROM ({VALID_FIXES_SQL})")

NEIGHBOR_COUNT_HISTOGRAM_SQL = histogram_sql(f"SELECT n_neighbors AS x FROM ({_LABELS})")


def predict_sql(labels: str, eps: float, min_pts: int, border_as_noise: bool = False) -> str:
    r2 = "NULL" if border_as_noise else "r2"
    need = min_pts - 1
    return f"""
WITH m AS ({labels}),
hits AS (SELECT a.probe_id, b.cluster_id, count(*) AS cnt FROM probe_points a JOIN m AS b
         ON {_band(eps)} AND {_DIST['euclidean']} <= {eps!r} GROUP BY ALL),
agg AS (SELECT probe_id,
               min(cluster_id) FILTER (WHERE cluster_id <> 0 AND cnt >= {need}) AS r1,
               min(cluster_id) FILTER (WHERE cluster_id <> 0 AND cnt >= 1) AS r2,
               coalesce(sum(cnt) FILTER (WHERE cluster_id = 0), 0) AS n0
        FROM hits GROUP BY probe_id)
SELECT p.probe_id,
       CAST(CASE WHEN p.lat IS NULL OR p.lon IS NULL THEN NULL
            ELSE coalesce(r1, {r2}, CASE WHEN coalesce(n0, 0) >= {need} THEN -1 END, 0) END AS BIGINT) AS predicted
FROM probe_points p LEFT JOIN agg USING (probe_id)
"""


PREDICT_SQL = predict_sql(_LABELS, 1e-4, 3)

PREDICT_BORDER_AS_NOISE_SQL = predict_sql(dbscan_sql(VALID_FIXES_SQL, 1e-4, 3, border_as_noise=True), 1e-4, 3, True)

MODEL_TRAIN_AND_SCORE_SQL = PREDICT_SQL


def _centroids(labels: str, keys: str) -> str:
    """Per-cluster size and exact-decimal means of the labelled points query ``labels``."""
    return f"""
SELECT {keys}cluster_id, count(*) AS n_points,
       CAST(avg(CAST(lat AS DECIMAL(38,18))) AS DOUBLE) AS lat,
       CAST(avg(CAST(lon AS DECIMAL(38,18))) AS DOUBLE) AS lon,
       coalesce(CAST(avg(CAST(measure AS DECIMAL(38,18))) AS DOUBLE), CAST('NaN' AS DOUBLE)) AS avg_measure,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({labels}) WHERE cluster_id <> 0 GROUP BY ALL
"""


_DAY_POINTS = f"SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM ({VALID_FIXES_SQL}) WHERE ts IS NOT NULL"

DAILY_HOTSPOTS_SQL = f"""
SELECT day, cluster_id, n_points, lat, lon, avg_measure
FROM ({_centroids(dbscan_sql(_DAY_POINTS, 8e-4, 2, group='day'), 'day, ')})
"""

_STOP_POINTS = f"SELECT * FROM ({VALID_FIXES_SQL}) WHERE measure < 5"

DEVICE_STOP_CLUSTERS_SQL = f"""
SELECT device_id, cluster_id, n_points, lat, lon, first_ts, last_ts
FROM ({_centroids(dbscan_sql(_STOP_POINTS, 2e-4, 5, group='device_id'), 'device_id, ')})
"""

FATIGUE_HOTSPOTS_SQL = f"""
SELECT cluster_id, count(*) AS n_points,
       CAST(avg(CAST(lat AS DECIMAL(38,18))) AS DOUBLE) AS lat,
       CAST(avg(CAST(lon AS DECIMAL(38,18))) AS DOUBLE) AS lon,
       CAST(avg(CAST(measure AS DECIMAL(38,18))) AS DOUBLE) AS avg_level,
       count(DISTINCT device_id) AS n_devices
FROM ({dbscan_sql(ALERT_POINTS_SQL, 8e-4, 2)}) WHERE cluster_id <> 0 GROUP BY cluster_id
"""

_FLEET_LABELS = dbscan_sql(VALID_FIXES_SQL, 8e-4, 2)

# The latest shift at or before each fix; one shift per (device, time): the largest id.
DRIVER_HOTSPOTS_SQL = f"""
WITH sh AS (SELECT DISTINCT ON (shift_id) * FROM driver_shifts ORDER BY shift_id),
last_at AS (SELECT device_id, ts, max(shift_id) AS shift_id FROM sh GROUP BY device_id, ts),
named AS (SELECT l.device_id, l.ts, lower(trim(sh.driver_name)) AS driver FROM last_at l JOIN sh USING (shift_id)),
f AS (SELECT point_id, cluster_id, device_id, ts FROM ({_FLEET_LABELS}) WHERE cluster_id <> 0)
SELECT f.cluster_id, n.driver, count(*) AS n_points
FROM f ASOF LEFT JOIN named n ON f.device_id = n.device_id AND f.ts >= n.ts
GROUP BY ALL
"""

HOTSPOT_ZONE_OVERLAP_SQL = f"""
WITH c AS ({_centroids(_FLEET_LABELS, '')})
SELECT c.cluster_id, z.zone_id, c.n_points FROM c JOIN zones z
  ON z.min_lat <= c.lat AND z.min_lon <= c.lon
 AND CASE WHEN z.upper_closed THEN c.lat <= z.max_lat AND c.lon <= z.max_lon
          ELSE c.lat < z.max_lat AND c.lon < z.max_lon END
"""



# Valid fixes with a time, with their trip.
_TRIP_FIXES = f"""
SELECT v.*, trip_id FROM ({VALID_FIXES_SQL}) v
JOIN (SELECT DISTINCT ON (fix_id) fix_id, trip_id FROM gps_fixes ORDER BY fix_id) t ON t.fix_id = v.point_id
WHERE ts IS NOT NULL
"""

_SHIFTS = "SELECT DISTINCT ON (shift_id) * FROM driver_shifts ORDER BY shift_id"
_ALERTS = "SELECT DISTINCT ON (alert_id) * FROM fatigue_alerts ORDER BY alert_id"

TRIP_SESSION_REPORT_SQL = f"""
WITH f AS ({_TRIP_FIXES}), sh AS ({_SHIFTS}), al AS ({_ALERTS}),
s AS (SELECT device_id, trip_id, min(ts) AS t0, max(ts) AS t1 FROM f GROUP BY ALL),
step AS (SELECT device_id, trip_id, lat AS a, lon AS b, lag(lat) OVER w AS a0, lag(lon) OVER w AS b0
         FROM f WINDOW w AS (PARTITION BY device_id, trip_id ORDER BY ts, point_id)),
km AS (SELECT device_id, trip_id,
              sum(2 * 6371 * asin(sqrt(power(sin(radians(a - a0) / 2), 2)
                  + cos(radians(a)) * cos(radians(a0)) * power(sin(radians(b - b0) / 2), 2)))) AS km
       FROM step WHERE a0 IS NOT NULL GROUP BY ALL),
figures AS (
  SELECT device_id, trip_id, date_diff('microsecond', t0, t1) / 1e6 AS duration, coalesce(km, 0) AS km,
         (SELECT count(*) FROM al WHERE al.device_id = s.device_id AND al.ts BETWEEN t0 AND t1) AS alarms,
         (SELECT count(DISTINCT lower(trim(driver_name))) FROM sh WHERE sh.device_id = s.device_id
          AND (sh.ts > t0 AND sh.ts <= t1 OR shift_id = (
            SELECT arg_max(x.shift_id, (x.ts, x.shift_id)) FROM sh x WHERE x.device_id = s.device_id AND x.ts <= t0))) AS drivers
  FROM s LEFT JOIN km USING (device_id, trip_id))
SELECT device_id, trip_id, 'Duration' AS dtype, 'second' AS unit, CAST(duration AS DOUBLE) AS value FROM figures
UNION ALL SELECT device_id, trip_id, 'Distance', 'kilometer', km FROM figures
UNION ALL SELECT device_id, trip_id, 'Fatigue_nb', 'unit', alarms FROM figures
UNION ALL SELECT device_id, trip_id, 'Driver_nb', 'unit', drivers FROM figures
"""

VEHICLE_EVENT_MAP_SQL = f"""
WITH f AS (SELECT * FROM ({VALID_FIXES_SQL}) WHERE ts IS NOT NULL),
e AS (SELECT 'driver' AS kind, shift_id AS event_id, device_id, ts, driver_name AS value, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
      FROM ({_SHIFTS})
      UNION ALL
      SELECT 'fatigue', alert_id, device_id, ts, CAST(level AS VARCHAR), lat, lon FROM ({_ALERTS})),
p AS (SELECT kind, event_id, arg_max({{'lat': f.lat, 'lon': f.lon}}, (f.ts, f.point_id)) AS last_fix
      FROM e JOIN f ON f.device_id = e.device_id AND f.ts <= e.ts GROUP BY ALL)
SELECT e.kind, e.event_id, device_id, ts, value,
       CASE WHEN isfinite(lat) AND isfinite(lon) THEN lat ELSE last_fix.lat END AS lat,
       CASE WHEN isfinite(lat) AND isfinite(lon) THEN lon ELSE last_fix.lon END AS lon
FROM e LEFT JOIN p ON p.kind = e.kind AND p.event_id = e.event_id
"""

ZONE_VISITS_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY device_id, trip_id ORDER BY ts, point_id) AS place FROM ({_TRIP_FIXES})),
i AS (SELECT zone_id, f.*, place - row_number() OVER (PARTITION BY zone_id, device_id, trip_id ORDER BY ts, point_id) AS run
      FROM f JOIN zones z ON lat >= min_lat AND lon >= min_lon
       AND CASE WHEN upper_closed THEN lat <= max_lat AND lon <= max_lon ELSE lat < max_lat AND lon < max_lon END)
SELECT zone_id, arg_min(point_id, (ts, point_id)) AS first_point_id, device_id, trip_id,
       min(ts) AS entered_at, max(ts) AS left_at, count(*) AS n_fixes
FROM i GROUP BY zone_id, device_id, trip_id, run
"""


def _outcome(eps: float, min_pts: int) -> str:
    return f"""
SELECT CAST({eps} AS DOUBLE) AS eps, {min_pts} AS min_pts,
       count(DISTINCT cluster_id) FILTER (cluster_id <> 0) AS n_clusters, count(*) FILTER (is_core) AS n_core,
       count(*) FILTER (is_border) AS n_border, count(*) FILTER (NOT is_core AND NOT is_border) AS n_noise,
       coalesce(max(size) FILTER (cluster_id <> 0), 0) AS largest_cluster
FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM ({dbscan_sql(VALID_FIXES_SQL, eps, min_pts)}))
"""


CLUSTER_SETTINGS_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_outcome(eps, min_pts)})" for eps in (1e-4, 8e-4, 16e-4) for min_pts in (2, 3, 6)
)
