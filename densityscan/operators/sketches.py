"""How many grid cells each device was seen in, a cheap measure of its spread.

Repeated cells are removed before the count, with partial aggregation, so a
device that sends most of the rows from one place costs a row per cell and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def occupied_cells(
    points: DataFrame, cell: float = 0.001, key: str = "device_id", lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """``<key>, n_cells``: distinct grid cells ``(floor(lat/cell), floor(lon/cell))`` per group."""
    cells = points.select(
        key,
        F.floor(F.col(lat) / F.lit(cell)).alias("_ci"),
        F.floor(F.col(lon) / F.lit(cell)).alias("_cj"),
    ).distinct()
    known = F.col("_ci").isNotNull() & F.col("_cj").isNotNull()
    return cells.groupBy(key).agg(F.count_if(known).alias("n_cells"))
