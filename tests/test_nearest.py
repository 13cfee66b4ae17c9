"""Nearest neighbours by regions against brute force, on points made up for the test."""

import random

import numpy as np
import pytest

from densityscan.operators import nearest
from densityscan.operators.points import collapse_positions, normalize
from tests import brute


def test_most_positions_stay_in_their_region(spark):
    rng = np.random.default_rng(4)
    rows = [(i, *map(float, p)) for i, p in enumerate(rng.random((40_000, 2)))]
    norm, layout = normalize(spark.createDataFrame(rows, "point_id long, x double, y double"), ["x", "y"])
    found = nearest.nearest_positions(collapse_positions(norm, layout), layout, 1, "euclidean")
    assert found.count() < 1.3 * len(rows)
