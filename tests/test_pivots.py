"""The distance join of long vectors against brute force, on vectors made up for the test."""

import numpy as np
import pytest

from densityscan.operators.clustering import dbscan
from densityscan.operators.neighbors import neighbor_pairs
from densityscan.operators.pivots import candidate_pairs
from densityscan.operators.points import collapse_positions, normalize
from densityscan.settings import DbscanSettings
from densityscan.sources.fixes import embedding_points
from tests import brute

DIMS = 64


def vectors(groups, n, seed=1):
    """Unit vectors: ``groups`` crowds of them, or without structure if 0."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(max(groups, 1), DIMS)) * (groups > 0)
    v = centres[np.arange(n) % max(groups, 1)] + rng.normal(size=(n, DIMS)) * (0.15 if groups else 1)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def frame(spark, v):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "point_id long, v array<double>")


@pytest.mark.parametrize("groups, metric, eps", [(6, "euclidean", 0.2), (0, "euclidean", 1.2), (6, "manhattan", 1.3)])
def test_pairs_equal_brute_force(spark, groups, metric, eps):
    v = vectors(groups, 220)
    v[7] = v[3]
    v[9] *= 1e25
    want = {(i, j) for i in range(len(v)) for j in range(i + 1, len(v)) if brute.dist(metric, v[i], v[j]) <= eps}
    got = neighbor_pairs(frame(spark, v), "v", eps, metric, DIMS).select("id_a", "id_b").collect()
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want) > 10


def test_groups_are_pruned(spark):
    """The share of pairs compared falls when the vectors form groups."""
    share = {}
    for groups in (0, 20):
        norm, layout = normalize(frame(spark, vectors(groups, 2000)), "v", DIMS)
        n = candidate_pairs(collapse_positions(norm, layout), layout, 0.3, "euclidean").count()
        share[groups] = n / (2000 * 1999 / 2)
    assert share[20] < 0.2 * share[0]
    assert share[20] < 0.15


def test_clusters_of_vectors(spark):
    v = vectors(4, 160)
    got = dbscan(frame(spark, v), "v", DbscanSettings(0.21, 4), DIMS).collect()
    assert {r.point_id: r.cluster_id for r in got} == brute.dbscan(dict(enumerate(v)), 0.21, 4)
    assert dbscan(frame(spark, v).limit(0), "v", DbscanSettings(0.21, 4), DIMS).count() == 0
