"""Clusters of small tiles, joined along their edges, are those of the whole table."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from densityscan.functions.distance import EUCLIDEAN
from densityscan.operators import tiles
from densityscan.operators.clustering import dbscan
from densityscan.settings import DbscanSettings

from . import brute


@pytest.mark.parametrize("metric", ["euclidean", "chebyshev"])
def test_clusters_across_tiles_of_several_sizes(spark, monkeypatch, metric):
    monkeypatch.setattr(tiles, "TILE_BITS", (4, 2, 1))
    monkeypatch.setattr(tiles, "CROWDED", 20)
    rng = random.Random(len(metric))
    pts = {i: (rng.choice([-1.0, 4.0, 9.0]) + rng.gauss(0, 0.9), rng.gauss(0, 0.9)) for i in range(500)}
    df = spark.createDataFrame([(i, *p) for i, p in pts.items()], "point_id long, x double, y double")
    got = dbscan(df, ["x", "y"], DbscanSettings(eps=0.2, min_pts=4, metric=metric)).collect()
    assert {r.point_id: r.cluster_id for r in got} == brute.dbscan(pts, 0.2, 4, metric)


def test_positions_reach_few_tiles(spark):
    """A position is sent to its own tile and to those whose margin holds it, not to every cell around."""
    df = spark.range(20_000).selectExpr("id % 200 * 0.4 AS _c0", "floor(id / 200) * 0.4 AS _c1", "id AS pos_id", "1L AS weight")
    found = tiles.cluster_tiles(df, tiles.Layout(2), DbscanSettings(eps=0.5, min_pts=3))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1 and "Join" not in plan
    assert found.where("own").count() == 20_000


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_crowded_cells_with_loose_points_around_them(spark, metric):
    rng = random.Random(len(metric))
    pts = {i: (rng.choice([0.0, 2.1]) + rng.gauss(0, 0.25), rng.gauss(0, 0.25)) for i in range(900)}
    pts |= {i: (rng.uniform(-3, 5), rng.uniform(-3, 3)) for i in range(900, 1000)}
    df = spark.createDataFrame([(i, *p) for i, p in pts.items()], "point_id long, x double, y double")
    got = dbscan(df, ["x", "y"], DbscanSettings(eps=0.7, min_pts=9, metric=metric)).collect()
    assert {r.point_id: r.cluster_id for r in got} == brute.dbscan(pts, 0.7, 9, metric)


def test_dense_spots_that_face_each_other_are_linked_with_few_comparisons():
    """Two cells with a free one between them: only positions near the gap are within eps of the other cell."""
    compared = []

    def counted(d):
        compared.append(len(d))
        return EUCLIDEAN.from_differences(d)

    settings = DbscanSettings(eps=1.0, min_pts=3, metric=replace(EUCLIDEAN, from_differences=counted))
    n, side = 4000, EUCLIDEAN.linked_side(1.0, 2)
    x = np.random.default_rng(5).uniform(0.01, 0.99, (2 * n, 2)) * side
    x[n:, 0] += 2 * side
    rows = pd.DataFrame({"_c0": x[:, 0], "_c1": x[:, 1], "pos_id": np.arange(2 * n), "weight": 1, "_bits": 6, "_t0": 0, "_t1": 0})
    rows["_f0"], rows["_f1"] = [np.floor(x[:, i] / side).astype(int) for i in (0, 1)]
    found = pd.concat(tiles._worker(tiles.Layout(2), settings, 2, ["_bits", "_t0", "_t1"])(iter([rows])))
    own = found[found["own"]]
    assert len(own) == 2 * n and own["is_core"].all() and (own["root"] == 0).all()
    assert sum(compared) < 20 * n
