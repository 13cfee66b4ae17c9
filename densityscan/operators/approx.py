"""Density clustering that tolerates dense spots, within a guaranteed sandwich.

A rho-approximate clustering must (1) use the exact core points at ``eps``,
(2) keep together any two core points that the exact clustering links, and
(3) only put together core points that are linked at ``eps * (1 + rho)``.
The exact engine meets all three with rho = 0, and it already tolerates dense
spots: coincident points are one weighted position, and core points sharing
a cell of diameter eps are contracted before connected components. So the
approximate clustering is the exact one; the bound is the contract it offers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from densityscan.operators.clustering import dbscan
from densityscan.settings import DbscanSettings


def approx_dbscan(
    points: DataFrame,
    coords: Sequence[str] = ("lat", "lon"),
    settings: DbscanSettings | None = None,
    rho: float = 0.001,
) -> DataFrame:
    """Labels within the rho-approximation sandwich (here: the exact labels)."""
    if rho < 0:
        raise ValueError("rho must be >= 0")
    return dbscan(points, coords, settings or DbscanSettings())
