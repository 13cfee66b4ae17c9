"""Models over array coordinates and with a caller's distance; export lines; the fix table."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from densityscan.functions.ground import EARTH_RADIUS_M, GROUND_METRES, surface_point
from densityscan.plans.fleet import daily_hotspots, fix_table, fix_table_upsert, merge_fix_batch
from densityscan.plans.model import DbscanModel, train
from densityscan.settings import DbscanSettings
from densityscan.sources.traces import ingest_trace_exports

from . import brute


def test_array_model_survives_saving(spark, out_dir):
    rng = random.Random(5)
    pts = {i: tuple(rng.choice((0, 5)) + rng.gauss(0, 0.6) for _ in range(4)) for i in range(120)}
    asked = {i: tuple(rng.choice((0, 5)) + rng.gauss(0, 1.0) for _ in range(4)) for i in range(60)}
    labels = brute.dbscan(pts, 1.2, 4)
    frame = spark.createDataFrame([(i, list(p)) for i, p in pts.items()], "point_id long, v array<double>")
    train(frame, DbscanSettings(eps=1.2, min_pts=4), "v", measure=None, dims=4).save(out_dir + "/model")
    queries = spark.createDataFrame([(i, list(p)) for i, p in asked.items()] + [(99, None)], "probe_id long, v array<double>")
    got = {r.probe_id: r.predicted for r in DbscanModel.load(spark, out_dir + "/model").predict(queries).collect()}
    assert got.pop(99) is None
    assert got == {i: brute.predict(pts, labels, q, 1.2, 4) for i, q in asked.items()}


def _metres(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_ground_distance_near_the_pole_and_the_date_line(spark, out_dir):
    points = [(10.0, 20.0), (10.00005, 20.0), (80.0, 30.0), (80.0, 30.0004), (5.0, 180.0), (5.0, -180.0), (5.0, 179.99996)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "point_id long, lat double, lon double")
    placed = df.select("point_id", surface_point(F.col("lat"), F.col("lon")).alias("here"))
    model = train(placed, DbscanSettings(eps=11.0, min_pts=2, metric=GROUND_METRES), "here", measure=None, dims=3)
    assert {r.point_id: r.cluster_id for r in model.points.collect()} == {0: 1, 1: 1, 2: 3, 3: 3, 4: 5, 5: 5, 6: 5}
    model.save(out_dir + "/model")
    with pytest.raises(ValueError, match="unknown metric"):
        DbscanModel.load(spark, out_dir + "/model")
    again = DbscanModel.load(spark, out_dir + "/model", GROUND_METRES)
    asked = placed.withColumnRenamed("point_id", "probe_id")
    assert {tuple(r) for r in again.predict(asked).collect()} == {tuple(r) for r in model.predict(asked).collect()}
    x, y = ([F.get("here", i) for i in range(3)], [F.lit(float(c)) for c in placed.first().here])
    for row in placed.select("point_id", GROUND_METRES.distance(x, y).alias("d")).collect():
        assert math.isclose(row.d, _metres(points[row.point_id], points[0]), rel_tol=1e-6, abs_tol=1e-6)


def test_damaged_export_lines(spark):
    # lines made up for the test
    lines = {
        1: '"2026-03-02 10:00:00";"41,5";"2.1";"80";"NaN";"30";"12',  # cut inside the seventh field
        2: '"2026-03-02 10:00:00";"41.5d";"2.1";"80";"90";"30"',
        3: '"2026-03-02 10:00:00";"41.5";"2.',
        4: '"2026-03-02 10:00:00.25";41.5; 2.1\t;"a;b";;30',
        5: ';' * 3000 + '"' * 3001,
    }
    df = spark.createDataFrame([(i, "f", i, t) for i, t in lines.items()], "line_id long, file_name string, line_no int, line string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for other in (zone, "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            seen.append({r.line_id: r for r in ingest_trace_exports(df).withColumn("us", F.unix_micros("ts")).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = seen[0]
    assert {i: r.reason for i, r in got.items()} == {1: None, 2: "number", 3: "fields", 4: None, 5: "timestamp"}
    assert (got[1].lat, got[1].heading, got[4].lon, got[4].altitude) == (41.5, None, 2.1, None)
    assert {i: r.us for i, r in got.items()} == {i: r.us for i, r in seen[1].items()}
    assert got[4].us == int(datetime.datetime(2026, 3, 2, 10, tzinfo=datetime.timezone.utc).timestamp() * 1e6) + 250_000


def _fixes(spark, folder):
    return spark.read.parquet(f"{folder}/sf0.001/gps_fixes.parquet")


def test_fix_table_holds_every_fix_once(spark, data_dir, out_dir):
    fixes = _fixes(spark, data_dir)
    table = fix_table_upsert(fixes, out_dir + "/table")
    want = {tuple(map(str, r)) for r in fixes.distinct().collect()}
    assert sorted(tuple(map(str, r)) for r in table.collect()) == sorted(want)
    merge_fix_batch(fixes.where(F.col("fix_id") % 3 == 0), out_dir + "/table")
    assert fix_table(fixes, out_dir + "/table").count() == len(want)


def test_days_do_not_depend_on_the_session_time_zone(spark, data_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = {tuple(r) for r in daily_hotspots(_fixes(spark, data_dir)).select("day", "cluster_id", "n_points").collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = {tuple(r) for r in daily_hotspots(_fixes(spark, data_dir)).select("day", "cluster_id", "n_points").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want
