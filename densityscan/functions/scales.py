"""Display columns of the hotspot report, as native column expressions.

Spark compares NaN as larger than every number (``NaN >= 70`` is true), so
every stepped mapping tests for NaN first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stepped display value of a mean speed: (upper bound exclusive, value) in
# ascending order; from the last bound up the value is STEP_TOP, and a missing
# or NaN mean gives STEP_NAN.
STEP_LEVELS = [(20.0, 2.0), (50.0, 10.0), (60.0, 20.0), (70.0, 30.0)]
STEP_TOP = 40.0
STEP_NAN = 1.0

# Speed band edges: band 1 is below 30, bands 2-7 are [30,40) ... [80,90),
# band 8 is 90 and above.
BAND_EDGES = [30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0]

# Min-max scaling maps the data's measure range onto 0..MINMAX_TOP.
MINMAX_TOP = 10.0


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def step_scale(avg: Column) -> Column:
    """Stepped display value of a mean measure; edges belong to the higher step."""
    expr = F.when(_missing(avg), F.lit(STEP_NAN))
    for bound, value in STEP_LEVELS:
        expr = expr.when(avg < F.lit(bound), F.lit(value))
    return expr.otherwise(F.lit(STEP_TOP))


def measure_band(avg: Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Band 1..len(edges)+1 of a mean measure; null when it is missing or NaN."""
    expr = F.when(_missing(avg), F.lit(None).cast("int"))
    for i, edge in enumerate(edges):
        expr = expr.when(avg < F.lit(edge), F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def minmax_scale(avg: Column, lo: float | None, hi: float | None) -> Column:
    """``10 * (avg - lo) / (hi - lo)``; null when the range is empty or the mean is missing."""
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return F.when(~_missing(avg), F.lit(MINMAX_TOP) * (avg - F.lit(lo)) / F.lit(hi - lo))


def log_scale() -> Column:
    """The report's log column, which is always 0."""
    return F.lit(0.0)


def log_scale_formula(avg: Column) -> Column:
    """``1 + log10(avg)`` for a positive finite mean, else null."""
    ok = avg.isNotNull() & ~F.isnan(avg) & (avg > 0) & (avg < F.lit(float("inf")))
    return F.when(ok, F.lit(1.0) + F.log10(avg))


def cluster_extent(lat: Column, lon: Column, radius: Column, legacy: bool = False) -> dict[str, Column]:
    """Square of side ``2 * radius`` around a centre: north, south, east, west.

    North and south move latitude, east and west longitude. ``legacy`` swaps
    the axes, as the legacy report layout does.
    """
    if legacy:
        lat, lon = lon, lat
    return {
        "north": lat + radius,
        "south": lat - radius,
        "east": lon + radius,
        "west": lon - radius,
    }
