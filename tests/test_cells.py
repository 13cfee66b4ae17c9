"""Counting and clustering through pairs of cells: equal to brute force, without quadratic work."""

import random

import numpy as np
import pytest

from densityscan.functions.distance import get_metric
from densityscan.operators.cells import CellTree, NearCells
from densityscan.operators.clustering import dbscan, label_positions_cells, point_roles
from densityscan.operators.points import collapse_positions, normalize
from densityscan.settings import DbscanSettings
from tests import brute


def crowd(rng, n, dims, spread=1.0):
    """Points in two crowds and some far from everything, with repeated ones."""
    pts = [[rng.gauss(3.0 * (k % 2), 0.3 * spread) for _ in range(dims)] for k in range(n)]
    pts += [[rng.uniform(-9, 9) for _ in range(dims)] for _ in range(n // 10)]
    pts += [pts[0]] * 5 + [[1e25] * dims, [-1e300] + [0.0] * (dims - 1)]
    return dict(enumerate(pts))


def frame(spark, pts):
    return spark.createDataFrame([(k, list(map(float, p))) for k, p in pts.items()], "point_id long, v array<double>")


def numpy_counts(pts, eps):
    xs = np.array(list(pts.values()))
    with np.errstate(over="ignore", invalid="ignore"):
        return {k: int((np.sqrt(((xs - x) ** 2).sum(1)) <= eps).sum()) for k, x in zip(pts, xs)}


def test_compared_pairs_do_not_grow_with_the_square(spark):
    """Eight times the points in the same place: all pairs would be 64 times as many."""
    metric, compared = get_metric("euclidean"), []
    for n in (4_000, 32_000):
        rng = np.random.default_rng(1)
        df = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(rng.random((n, 2)))], "point_id long, x double, y double")
        norm, layout = normalize(df, ["x", "y"])
        tree = CellTree.build(collapse_positions(norm, layout), layout, 0.5, metric)
        compared.append(NearCells.find(tree).compared().first().n)
    assert compared[1] < 30 * compared[0]
    assert compared[1] < 32_000**2 / 2 / 8


@pytest.mark.parametrize("dims, eps, min_pts", [(3, 0.5, 6), (4, 0.6, 8), (5, 0.7, 5), (6, 0.9, 6)])
@pytest.mark.parametrize("border_as_noise", [False, True])
def test_clusters_in_several_dimensions(spark, dims, eps, min_pts, border_as_noise, monkeypatch):
    monkeypatch.setattr("densityscan.operators.cells.DIRECT_PAIRS", 30)
    pts = crowd(random.Random(dims), 260, dims)
    got = dbscan(frame(spark, pts), "v", DbscanSettings(eps, min_pts, border_as_noise=border_as_noise), dims)
    assert {r.point_id: r.cluster_id for r in got.collect()} == brute.dbscan(pts, eps, min_pts, border_as_noise=border_as_noise)


def test_clusters_that_almost_touch(spark):
    """Cells whose first points are too far apart are linked by other points, and only if these are near enough."""
    rng = random.Random(5)
    pts = {k: [rng.uniform(0, 1) + (k % 3) * gap, rng.uniform(0, 0.2), 0.0] for k, gap in enumerate([1.02, 1.06] * 150)}
    for eps in (0.05, 0.1, 0.2):
        lab = label_positions_cells(frame(spark, pts), "v", DbscanSettings(eps, 3), 3)
        assert {r.point_id: r.cluster_id for r in lab.attach().collect()} == brute.dbscan(pts, eps, 3)
