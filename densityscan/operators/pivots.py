"""Distance self-join of vectors with many dimensions, by pivots.

A grid cannot prune in many dimensions: every position has neighbours in nearly
every cell. Distances to a few chosen positions, the pivots, still do when the
vectors form groups. Each position belongs to its nearest pivot, and the triangle
inequality bounds its distance to everything in another pivot's group. It is
compared only with groups that may hold a neighbour, and there only with members
whose own distance to the pivot is similar.

On vectors without any structure nothing can be pruned, and the join compares
nearly all pairs, as any exact method does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densityscan.functions.distance import METRICS, Metric
from densityscan.operators.nearest import NORMS
from densityscan.operators.points import Layout
from densityscan.runtime import cut_lineage

#: At most this many pivots. A position is copied to at most as many groups.
MAX_PIVOTS = 64

#: Positions per pivot in small tables.
PER_PIVOT = 32

_MARGIN = 1e-9


def applies(metric: Metric) -> bool:
    """Whether the metric is one whose distances are known to obey the triangle inequality."""
    return metric is METRICS.get(metric.name) and metric.name in NORMS


def to_pivots(vectors: np.ndarray, pivots: np.ndarray, norm: str) -> np.ndarray:
    """Distances of vectors (rows) to pivots (columns)."""
    with np.errstate(over="ignore"):
        return np.stack([NORMS[norm](np.abs(vectors - p).T) for p in pivots], axis=1)


def candidate_pairs(positions: DataFrame, layout: Layout, eps: float, norm: str) -> DataFrame:
    """Every pair of positions that may lie within ``eps``, once, with the columns of both (``l`` and ``r``)."""
    keys, coords = layout.keys, layout.coords
    rows = positions.select(*keys, *coords, "pos_id", "weight")
    n = rows.count()
    wanted = min(MAX_PIVOTS, max(1, n // PER_PIVOT))
    # an arbitrary but repeatable choice; at most MAX_PIVOTS rows reach the driver
    pivots = rows.select(*coords, F.xxhash64("pos_id").alias("h")).orderBy("h").limit(wanted).toPandas()[coords].to_numpy(float)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distance = to_pivots(batch[coords].to_numpy(float), pivots, norm)
            yield batch.assign(home=distance.argmin(1), to_home=distance.min(1))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    placed = cut_lineage(rows.mapInPandas(place, schema + ", home long, to_home double"))
    far = placed.groupBy("home").agg(F.max("to_home").alias("radius")).toPandas()
    radius = np.full(max(len(pivots), 1), -np.inf)
    radius[far["home"]] = far["radius"]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distance = to_pivots(batch[coords].to_numpy(float), pivots, norm)
            home = batch["home"].to_numpy()
            most = eps * (1 + _MARGIN) + _MARGIN * distance
            near = (distance - radius <= most) & (distance - distance[np.arange(len(home)), home][:, None] <= 2 * most)
            near &= np.arange(len(pivots)) >= home[:, None]  # the member of the later group waits for the other
            row, group = np.nonzero(near)
            yield batch.iloc[row].drop(columns="to_home").assign(visited=group, to_pivot=distance[row, group], home=home[row])

    visits = placed.mapInPandas(visit, schema + ", home long, visited long, to_pivot double")
    left = visits.select(*[F.col(c).alias("l" + c) for c in visits.columns])
    right = placed.select(*[F.col(c).alias("r" + c) for c in placed.columns])
    same = [F.col("l" + k) == F.col("r" + k) for k in keys]
    once = (F.col("lhome") != F.col("rhome")) | (F.col("lpos_id") < F.col("rpos_id"))
    most = eps * (1 + _MARGIN) + _MARGIN * F.col("lto_pivot")
    return left.join(right, [F.col("lvisited") == F.col("rhome"), *same]).where(
        once & (F.abs(F.col("lto_pivot") - F.col("rto_home")) <= most)
    )
