"""Distance measures as native Spark column expressions.

A :class:`Metric` knows two things:

* ``distance(a, b)`` builds the distance between two points given as lists of
  coordinate columns. Everything is a built-in expression, so it runs inside
  whole-stage code generation.
* ``cell_keys(x, eps)`` maps one coordinate to grid keys such that two points
  within ``eps`` of each other agree on every key but the last and differ by at
  most one in the last. That property is what lets a distance self-join run as
  an equi-join on grid cells instead of a nested loop.

Euclidean, Manhattan and Chebyshev bound each axis difference by the distance,
so a plain grid of side ``eps`` works. Canberra does not bound raw differences,
but for ``eps < 1`` two neighbours must share the sign of every coordinate and
their absolute values differ by at most a fixed ratio, which is a grid on
``log|x|``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells are made a hair wider than eps so that rounding in the division can
# never put two points that are exactly eps apart two cells away.
_CELL_SLACK = 1.0 + 1e-9


def _diffs(a: Sequence[Column], b: Sequence[Column]) -> list[Column]:
    if len(a) != len(b):
        raise ValueError(f"points of different dimension: {len(a)} and {len(b)}")
    if not a:
        raise ValueError("points need at least one coordinate")
    return [x - y for x, y in zip(a, b)]


def _sum(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def euclidean_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Square root of the squared differences summed in axis order."""
    return F.sqrt(_sum([d * d for d in _diffs(a, b)]))


def manhattan_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of absolute differences."""
    return _sum([F.abs(d) for d in _diffs(a, b)])


def chebyshev_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Largest absolute difference."""
    diffs = [F.abs(d) for d in _diffs(a, b)]
    return diffs[0] if len(diffs) == 1 else F.greatest(*diffs)


def canberra_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of ``|a - b| / (|a| + |b|)``; a term with both values 0 counts 0."""
    terms = []
    for x, y in zip(a, b):
        denom = F.abs(x) + F.abs(y)
        terms.append(F.when(denom == 0, F.lit(0.0)).otherwise(F.abs(x - y) / denom))
    _diffs(a, b)
    return _sum(terms)


# Cell numbers beyond this are cut off there, so that stepping to the next cell cannot overflow.
_LAST_CELL = 2.0**61


def grid_cell(x: Column, side: float) -> Column:
    """Number of the cell of width ``side`` that holds ``x``.

    All positions too far out to number share the outermost cells. Neighbours
    still lie in the same or adjacent cells.
    """
    return F.floor(F.greatest(F.lit(-_LAST_CELL), F.least(F.lit(_LAST_CELL), x / F.lit(side)))).cast("long")


def _linear_cell_keys(x: Column, eps: float) -> list[Column]:
    return [grid_cell(x, eps * _CELL_SLACK)]


def _canberra_cell_keys(x: Column, eps: float) -> list[Column]:
    if not eps < 1.0:
        raise ValueError("the Canberra grid needs eps < 1; larger eps has no spatial pruning")
    # |a-b|/(|a|+|b|) <= eps with a, b of one sign  <=>  |ln|a| - ln|b|| <= ln((1+eps)/(1-eps))
    width = math.log((1.0 + eps) / (1.0 - eps)) * _CELL_SLACK
    sign = F.signum(x).cast("int")
    cell = F.when(x == 0, F.lit(0)).otherwise(F.floor(F.log(F.abs(x)) / F.lit(width))).cast("long")
    return [sign, cell]


@dataclass(frozen=True)
class Metric:
    """A distance measure usable for clustering, prediction and both histograms."""

    name: str
    distance: Callable[[Sequence[Column], Sequence[Column]], Column]
    cell_keys: Callable[[Column, float], list[Column]]
    # Side of a cube whose points are all within eps of each other, given
    # (eps, dims); None when the metric has no such cube.
    linked_side: Callable[[float, int], float] | None = None
    # The grid works below this radius.
    max_eps: float = math.inf
    # Whether the distance depends on the absolute differences alone and grows with each of them.
    # Whole boxes can then be compared.
    by_differences: bool = False
    # The same distance from an array of absolute differences, one row per pair of points.
    from_differences: Callable[[np.ndarray], np.ndarray] | None = None

    def __call__(self, a: Sequence[Column], b: Sequence[Column]) -> Column:
        return self.distance(a, b)


# A small margin keeps points on opposite corners of a cube strictly inside eps
# after rounding.
_SHRINK = 1.0 - 1e-9

EUCLIDEAN = Metric(
    "euclidean", euclidean_distance, _linear_cell_keys, lambda eps, d: eps / math.sqrt(d) * _SHRINK,
    by_differences=True, from_differences=lambda d: np.sqrt(_sum([c * c for c in d.T])),
)
MANHATTAN = Metric(
    "manhattan", manhattan_distance, _linear_cell_keys, lambda eps, d: eps / d * _SHRINK,
    by_differences=True, from_differences=lambda d: _sum(list(d.T)),
)
CHEBYSHEV = Metric(
    "chebyshev", chebyshev_distance, _linear_cell_keys, lambda eps, d: eps * _SHRINK,
    by_differences=True, from_differences=lambda d: d.max(axis=1),
)
CANBERRA = Metric("canberra", canberra_distance, _canberra_cell_keys, max_eps=1.0)

METRICS = {m.name: m for m in (EUCLIDEAN, MANHATTAN, CHEBYSHEV, CANBERRA)}


def get_metric(metric: str | Metric) -> Metric:
    """Look a metric up by name, or pass a :class:`Metric` through.

    A user-defined metric must supply its own ``cell_keys``: a grid that keeps
    every pair within ``eps`` in adjacent cells. Without one there is no way to
    avoid comparing all pairs, which this library does not do.
    """
    if isinstance(metric, Metric):
        return metric
    try:
        return METRICS[metric.lower()]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(METRICS)}") from None


def step_distances(a: Sequence[Column], b: Sequence[Column]) -> dict[str, Column]:
    """All four built-in distances between the same two points, by metric name."""
    return {name: m.distance(a, b) for name, m in METRICS.items()}
