import random

import pytest
from pyspark.sql import functions as F

from densityscan.functions.distance import step_distances
from densityscan.operators import spatial, summary
from densityscan.operators.clustering import dbscan
from densityscan.plans.model import DbscanModel, train
from densityscan.settings import DbscanSettings


def values(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "v double")


def pts_frame(spark, pts):
    return spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in pts.items()], "point_id long, x double, y double")


def test_metric_example(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 4.0)], "a double, b double, c double, d double")
    d = step_distances([F.col("a"), F.col("b")], [F.col("c"), F.col("d")])
    row = df.select(*[v.alias(k) for k, v in d.items()]).first()
    assert (row["euclidean"], row["manhattan"], row["chebyshev"], row["canberra"]) == (5.0, 7.0, 4.0, 2.0)


def test_summary_example(spark):
    pts = spark.createDataFrame(
        [(0, 0.0, 5.0, 10.0), (1, 1.0, 5.0, 20.0), (2, 2.0, 5.0, 60.0)], "point_id long, lat double, lon double, measure double"
    )
    lab = dbscan(pts, ("lat", "lon"), DbscanSettings(eps=1.0, min_pts=2))
    row = summary.cluster_summary(lab).first()
    assert (row["lat"], row["lon"], row["extreme_lat"], row["extreme_lon"]) == (1.0, 5.0, 0.0, 5.0)
    assert (row["avg_measure"], row["minmax_scale"], row["step_scale"], row["band"]) == (30.0, 4.0, 10.0, 2)
    assert (row["north"], row["south"], row["east"], row["west"]) == (2.0, 0.0, 6.0, 4.0)
    legacy = summary.cluster_summary(lab, legacy=True).first()
    assert (legacy["north"], legacy["south"], legacy["east"], legacy["west"]) == (6.0, 4.0, 2.0, 0.0)
    off = summary.cluster_measure_offsets(lab).first()
    assert (off["offset"], off["anchor_lat"], off["anchor_lon"]) == (20.0, 0.0, 5.0)


def test_exact_means_do_not_drift_across_band_edges(spark):
    pts = spark.createDataFrame(
        [(0, 0.0, 0.0, 20.1), (1, 0.0, 0.0, 39.9), (2, 0.0, 0.0, 30.0)], "point_id long, lat double, lon double, measure double"
    )
    lab = dbscan(pts, ("lat", "lon"), DbscanSettings(eps=1.0, min_pts=2))
    row = summary.cluster_summary(lab).first()
    assert row["avg_measure"] == 30.0 and row["band"] == 2


def test_prediction_rules(spark, out_dir):
    model_pts = pts_frame(spark, {i: (x, 0.0) for i, x in enumerate([0, 1, 2, 3, 10, 11.5])}).withColumn("measure", F.lit(0.0))
    queries = spark.createDataFrame(
        [(0, 1.5, 0.0), (1, 3.75, 0.0), (2, 10.75, 0.0), (3, 50.0, 0.0), (4, None, None)], "probe_id long, x double, y double"
    )
    s = DbscanSettings(eps=1.0, min_pts=3)
    m = train(model_pts, s, ("x", "y"))
    m.save(f"{out_dir}/model")
    loaded = DbscanModel.load(spark, f"{out_dir}/model")
    got = {r["probe_id"]: r["predicted"] for r in loaded.predict(queries).collect()}
    assert got == {0: 2, 1: 2, 2: -1, 3: 0, 4: None}
    m2 = train(model_pts, s.with_border_as_noise(), ("x", "y"))
    got2 = {r["probe_id"]: r["predicted"] for r in m2.predict(queries).collect()}
    assert got2 == {0: 2, 1: 0, 2: -1, 3: 0, 4: None}


def test_box_filter_edges(spark):
    pts = spark.createDataFrame(
        [(0, 1.0, 1.0), (1, 2.0, 2.0), (2, 2.0, 1.5), (3, 0.5, 0.5), (4, 3.0, 1.0)], "point_id long, lat double, lon double"
    )
    zones = spark.createDataFrame(
        [(10, 1.0, 1.0, 2.0, 2.0, False), (11, 1.0, 1.0, 2.0, 2.0, True), (12, 3.0, 0.0, 3.0, 5.0, True),
         (13, 3.0, 0.0, 3.0, 5.0, False), (14, 2.0, 2.0, 1.0, 1.0, True)],
        "zone_id long, min_lat double, min_lon double, max_lat double, max_lon double, upper_closed boolean",
    )
    got = sorted(tuple(r) for r in spatial.box_filter(pts, zones).select("zone_id", "point_id").collect())
    assert got == [(10, 0), (11, 0), (11, 1), (11, 2), (12, 4)]


def _tiles_reference(pts, eps, threshold, levels):
    lo = [min(p[i] for p in pts) for i in range(2)]
    hi = [max(p[i] for p in pts) for i in range(2)]
    out = []

    def inside(p, a, b, ahi, bhi):
        return all(a[i] <= p[i] and (p[i] < b[i] or (p[i] == hi[i] and b[i] == hi[i])) for i in range(2))

    def rec(a, b, level):
        n = sum(1 for p in pts if inside(p, a, b, None, None))
        sides = [b[i] - a[i] for i in range(2)]
        ax = 0 if sides[0] >= sides[1] else 1
        mid = a[ax] + sides[ax] / 2
        kids = []
        for k in range(2):
            ka, kb = list(a), list(b)
            if k == 0:
                kb[ax] = mid
            else:
                ka[ax] = mid
            kids.append((ka, kb))
        ok = level < levels and all(min(kb[i] - ka[i] for i in range(2)) >= 2 * eps for ka, kb in kids)
        if ok and max(sum(1 for p in pts if inside(p, ka, kb, None, None)) for ka, kb in kids) >= threshold:
            for ka, kb in kids:
                rec(ka, kb, level + 1)
        else:
            out.append((level, tuple(a), tuple(b), n))

    rec(lo, hi, 0)
    return sorted(out)


def test_density_tiles_match_recursive_split(spark):
    rng = random.Random(4)
    pts = [(rng.uniform(0, 1) ** 3, rng.uniform(0, 2)) for _ in range(600)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double")
    got = sorted(
        (r["level"], tuple(r["lower"]), tuple(r["upper"]), r["n_points"])
        for r in spatial.density_tiles(df, ["x", "y"], eps=0.01, threshold=40, levels=10).collect()
    )
    assert got == _tiles_reference(pts, 0.01, 40, 10)
    assert sum(t[3] for t in got) == 600
    assigned = spatial.density_tiles(df, ["x", "y"], eps=0.01, threshold=40, levels=10, assign=True)
    per_tile = {}
    for r in assigned.collect():
        per_tile[(tuple(r["lower"]), tuple(r["upper"]))] = per_tile.get((tuple(r["lower"]), tuple(r["upper"])), 0) + 1
    assert per_tile == {(t[1], t[2]): t[3] for t in got if t[3] > 0}
