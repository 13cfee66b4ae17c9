"""Clustering and neighbour counts by region against brute force, on points made up for the test."""

import os

import numpy as np
import pytest

from densityscan.functions.ground import GROUND_METRES
from densityscan.operators import regions
from densityscan.operators.clustering import counted_labels, dbscan
from densityscan.settings import DbscanSettings
from tests import brute


def crowds(dims, n, seed=3):
    """Two dense spots that nearly touch, a loose one, strays and repeated points."""
    rng = np.random.default_rng(seed)
    middle = np.zeros((3, dims))
    middle[1, 0], middle[2, 1] = 3.2, -4
    v = middle[rng.choice(3, n, p=[0.5, 0.4, 0.1])] + rng.uniform(-1, 1, (n, dims))
    v[: n // 20] = rng.uniform(-8, 8, (n // 20, dims))
    v[-30:] = v[-60:-30]
    return v


def frame(spark, v):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "point_id long, v array<double>")


@pytest.mark.parametrize("dims, metric, eps, min_pts", [
    (3, "chebyshev", 0.5, 3), (4, "manhattan", 1.6, 20), (4, "euclidean", 1.3, 60),
])
def test_clusters_and_roles_equal_brute_force(spark, monkeypatch, dims, metric, eps, min_pts):
    monkeypatch.setattr(regions, "REGION_SIZE", 60)
    v = crowds(dims, 500)
    settings = DbscanSettings(eps, min_pts, metric)
    found = counted_labels(frame(spark, v), "v", settings, dims).attach().collect()
    points = dict(enumerate(v))
    assert {r.point_id: r.cluster_id for r in found} == brute.dbscan(points, eps, min_pts, metric)
    assert {r.point_id: r.n_neighbors for r in found} == brute.counts(points, eps, metric)


def test_groups_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(regions, "REGION_SIZE", 60)
    v = crowds(3, 400)
    rows = [(i, None if i % 3 == 0 else i % 3, x.tolist()) for i, x in enumerate(v)]
    points = spark.createDataFrame(rows, "point_id long, device int, v array<double>")
    got = {r.point_id: r.cluster_id for r in dbscan(points, "v", DbscanSettings(0.9, 5), 3, ["device"]).where("device IS NOT NULL").collect()}
    want = {}
    for device in (1, 2):
        want |= brute.dbscan({i: x for i, x in enumerate(v) if i % 3 == device}, 0.9, 5)
    assert got == want


def test_what_is_stored_grows_with_the_points(spark):
    """No pairs are written, though every point has about a hundred neighbours outside its own cell."""
    def stored():
        top = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(top) for f in files)

    v = np.random.default_rng(5).uniform(0, 4, (4000, 4))
    before = stored()
    assert dbscan(frame(spark, v), "v", DbscanSettings(1.0, 150), 4).count() == len(v)
    assert stored() - before < 1000 * len(v)


def test_metres_on_the_ground(spark):
    """Both ways to write the distance agree, also for points a few metres apart."""
    rng = np.random.default_rng(2)
    a = rng.normal(size=(50, 3))
    a *= 6_371_000.0 / np.linalg.norm(a, axis=1, keepdims=True)
    b = a + rng.uniform(-9, 9, a.shape)
    pairs = spark.createDataFrame([(*map(float, p), *map(float, q)) for p, q in zip(a, b)], "a double, b double, c double, x double, y double, z double")
    got = [r[0] for r in pairs.select(GROUND_METRES.distance([pairs.a, pairs.b, pairs.c], [pairs.x, pairs.y, pairs.z])).collect()]
    assert GROUND_METRES.from_differences(np.abs(a - b)) == pytest.approx(got, rel=1e-12)
