"""Distances on the ground, in metres, as a metric for clustering and prediction.

Degrees of longitude shrink towards the poles and wrap at 180, so a grid over
latitude and longitude cannot find every neighbour. Positions are therefore
turned into points in space (:func:`surface_point`), where a plain grid does:
the straight line between two points is never longer than the way on the ground.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from densityscan.functions.distance import EUCLIDEAN, Metric, euclidean_distance

EARTH_RADIUS_M = 6_371_000.0


def surface_point(lat: Column, lon: Column) -> Column:
    """Array of the three coordinates, in metres, of a position in degrees; null if either is null."""
    r = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    point = F.array(r * F.cos(F.radians(lon)), r * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_RADIUS_M)
    return F.when(lat.isNotNull() & lon.isNotNull(), point)


def _great_circle(a: Sequence[Column], b: Sequence[Column]) -> Column:
    half = euclidean_distance(a, b) / (2 * EARTH_RADIUS_M)
    return F.asin(F.least(half, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def _linked_side(eps: float, dims: int) -> float:
    chord = 2 * EARTH_RADIUS_M * math.sin(min(eps / (2 * EARTH_RADIUS_M), math.pi / 2))
    return EUCLIDEAN.linked_side(chord, dims)


def _from_differences(d: np.ndarray) -> np.ndarray:
    return np.arcsin(np.minimum(EUCLIDEAN.from_differences(d) / (2 * EARTH_RADIUS_M), 1.0)) * (2 * EARTH_RADIUS_M)


GROUND_METRES = Metric(
    "ground_metres", _great_circle, EUCLIDEAN.cell_keys, _linked_side, by_differences=True, from_differences=_from_differences
)
