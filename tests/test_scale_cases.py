"""Cases that once broke at the edges: distant points, hot clusters, first weeks, shared scratch folders."""

import math

import pytest
from pyspark.sql import functions as F
from densityscan.operators.sketches import occupied_cells
from densityscan.operators.summary import cluster_centroids, cluster_extremes


def test_farthest_member_of_large_and_small_clusters(spark):
    rows = [(i, 1 if i % 7 else 2 + i % 3, float(i * 37 % 101), float(i * 53 % 97), 1.0) for i in range(900)]
    df = spark.createDataFrame(rows, "point_id long, cluster_id long, lat double, lon double, measure double")
    got = {r.cluster_id: (r.extreme_point_id, r.radius) for r in cluster_extremes(df).collect()}
    for cluster in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == cluster]
        lat, lon = (sum(r[k] for r in own) / len(own) for k in (2, 3))
        far = max(own, key=lambda r: (float(f"{math.hypot(r[2] - lat, r[3] - lon):.11e}"), -r[0]))
        assert got[cluster][0] == far[0]
        assert math.isclose(got[cluster][1], math.hypot(far[2] - lat, far[3] - lon))


def test_occupied_cells_are_exact_at_any_count(spark):
    df = spark.range(6000).select(
        F.when(F.col("id") < 5000, 1).otherwise(2).alias("device_id"),
        (F.col("id") % 400 * 0.001 + 0.0005).alias("lat"),
        F.lit(0.0).alias("lon"),
    )
    assert {tuple(r) for r in occupied_cells(df).collect()} == {(1, 400), (2, 400)}


def test_means_with_values_that_no_decimal_holds(spark):
    """One far value leaves the exact means of other clusters alone."""
    rows = [(1, 1, 0.1, 30.1), (2, 1, 0.2, 29.9), (3, 2, 1e300, 1e25), (4, 2, 0.0, 3e25)]
    df = spark.createDataFrame(rows, "point_id long, cluster_id long, lat double, measure double").withColumn("lon", F.lit(0.5))
    got = {r.cluster_id: (r.lat, r.avg_measure) for r in cluster_centroids(df).collect()}
    assert got[1] == (0.15, 30.0)
    assert math.isclose(got[2][0], 5e299) and math.isclose(got[2][1], 2e25)
