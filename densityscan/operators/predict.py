"""Scoring new locations against a clustering: the cluster each would join.

For every query point the labelled model points within ``eps`` are counted
per cluster id (core and border points alike; the model is not changed and
queries are scored independently). The first rule that matches wins:

1. a cluster (id != 0) has at least ``min_pts - 1`` of them: that cluster;
2. some cluster has at least one, and border points join clusters: that cluster;
3. at least ``min_pts - 1`` of them are noise: ``-1`` (a new cluster would form);
4. otherwise ``0``, noise.

Ties within a rule go to the smallest cluster id; a query with a null
coordinate gets a null prediction. It is one grid join of the queries against
the model's weighted positions and two small aggregations, so millions of
queries are scored in one pass instead of one model scan each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densityscan.operators.neighbors import probe_join
from densityscan.operators.points import Layout, coordinate_columns
from densityscan.settings import DbscanSettings

NEW_CLUSTER = -1


def predict(
    labelled: DataFrame,
    queries: DataFrame,
    settings: DbscanSettings,
    coords: str | Sequence[str] = ("lat", "lon"),
    query_coords: str | Sequence[str] | None = None,
    query_id: str = "probe_id",
    dims: int | None = None,
) -> DataFrame:
    """``<query_id>, predicted`` for every query row.

    Coordinates are named columns, or one array column of ``dims`` entries.
    """
    columns = coordinate_columns(coords, dims)
    layout = Layout(len(columns))
    model = labelled.select(
        *[c.alias(n) for c, n in zip(columns, layout.coords)], "cluster_id"
    ).groupBy(*layout.coords, "cluster_id").agg(F.count(F.lit(1)).alias("weight"))
    q = queries.select(
        F.col(query_id).alias("probe_id"),
        *[c.alias(n) for c, n in zip(coordinate_columns(query_coords or coords, dims), layout.coords)],
    )
    valid = q.dropna(subset=layout.coords)
    hits = probe_join(valid, layout, model, layout, settings.eps, settings.metric)
    per_cluster = hits.groupBy("probe_id", "cluster_id").agg(F.sum("weight").alias("cnt"))
    need = settings.min_pts - 1
    cid, cnt = F.col("cluster_id"), F.col("cnt")
    scored = per_cluster.groupBy("probe_id").agg(
        F.min(F.when((cid != 0) & (cnt >= need), cid)).alias("r1"),
        F.min(F.when((cid != 0) & (cnt >= 1), cid)).alias("r2"),
        F.sum(F.when(cid == 0, cnt).otherwise(0)).alias("n_noise"),
    )
    r2 = F.lit(None).cast("long") if settings.border_as_noise else F.col("r2")
    noise = F.coalesce(F.col("n_noise"), F.lit(0))
    decided = F.coalesce(
        F.col("r1"), r2, F.when(noise >= need, F.lit(NEW_CLUSTER)), F.lit(0)
    ).cast("long")
    has_coords = F.lit(True)
    for c in layout.coords:
        has_coords = has_coords & F.col(c).isNotNull()
    return q.join(scored, "probe_id", "left").select(
        F.col("probe_id").alias(query_id),
        F.when(has_coords, decided).cast("long").alias("predicted"),
    )
