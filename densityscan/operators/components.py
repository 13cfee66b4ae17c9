"""Connected components of a large graph, as DataFrame rounds.

Plain label propagation needs one round per hop, and GPS tracks form long
chains. The alternating *large-star* / *small-star* scheme (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) needs a number of
rounds logarithmic in the graph size instead. Each operation is a grouped
minimum and a join, so it runs with partial aggregation and spills; no
component is ever collected into one task.

Every round's edge table is written as a reliable checkpoint, which cuts the
lineage and lets a lost executor cost one round. The loop stops when the edges
form a forest of stars centred on each component's smallest node, and raises
instead of returning unconverged labels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densityscan.runtime import cut_lineage


class NotConverged(RuntimeError):
    """Raised when components are still changing after the allowed rounds."""


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its closed neighbourhood."""
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = sym.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least("u", "mv").alias("m")
    )
    return (
        sym.join(mins, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("m").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    mins = e.groupBy("b").agg(F.min("a").alias("m"))
    moved = (
        e.join(mins, "b")
        .where(F.col("a") != F.col("m"))
        .select(F.col("m").alias("a"), F.col("a").alias("b"))
    )
    own = mins.select(F.col("m").alias("a"), F.col("b"))
    return moved.unionByName(own).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node is a leaf of at most one centre and no centre is a leaf."""
    multi = e.groupBy("b").count().where(F.col("count") > 1).select(F.col("b").alias("n"))
    both = e.select(F.col("a").alias("n")).join(e.select(F.col("b").alias("n")), "n", "left_semi")
    return multi.unionByName(both).isEmpty()


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 64
) -> DataFrame:
    """Component of every node that appears in ``edges``: ``node, root``.

    ``root`` is the smallest node id of the component. Nodes without edges are
    not in the output; callers add them as their own roots.
    """
    e = cut_lineage(_normalize_edges(edges, src, dst))
    if e.isEmpty():
        return e.select(F.col("a").alias("node"), F.col("a").alias("root"))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            leaves = e.select(F.col("b").alias("node"), F.col("a").alias("root"))
            roots = e.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            return leaves.unionByName(roots)
        e = cut_lineage(_small_star(_large_star(e)))
    raise NotConverged(f"connected components did not converge in {max_rounds} rounds")


def local_components(pdf: pd.DataFrame) -> pd.DataFrame:
    """Connected components of one bounded batch of edges ``a, b``: ``node, root`` (root = min node).

    Vectorized hooking and pointer jumping: every root points at the
    smallest root it shares an edge with, pointers are shortcut until each
    node points at a root, and this repeats until both ends of every edge
    share a root.
    """
    a = pdf["a"].to_numpy(dtype=np.int64)
    b = pdf["b"].to_numpy(dtype=np.int64)
    nodes, inv = np.unique(np.concatenate([a, b]), return_inverse=True)
    ia, ib = inv[: len(a)], inv[len(a):]
    parent = np.arange(len(nodes))
    while True:
        ra, rb = parent[ia], parent[ib]
        if np.array_equal(ra, rb):
            break
        lo = np.minimum(ra, rb)
        np.minimum.at(parent, ra, lo)
        np.minimum.at(parent, rb, lo)
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})


def tiled_components(edges: DataFrame, tile_keys: list[str], max_rounds: int = 64) -> DataFrame:
    """Components of ``edges`` (``a, b`` plus the tile of each end: ``<key>_a``, ``<key>_b``).

    Edges inside one tile are solved per tile with :func:`local_components`;
    the caller guarantees a tile holds a bounded number of nodes. Only edges
    between tiles, rewritten to the local roots, go through the distributed
    star rounds. Returns ``node, root`` for every node with an edge.
    """
    same = F.lit(True)
    for k in tile_keys:
        same = same & (F.col(f"{k}_a") == F.col(f"{k}_b"))
    inner = edges.where(same).select(*[F.col(f"{k}_a").alias(k) for k in tile_keys], "a", "b").distinct()
    local = inner.groupBy(*tile_keys).applyInPandas(
        lambda pdf: local_components(pdf[["a", "b"]]), "node long, root long"
    )
    local = cut_lineage(local)
    la = local.select(F.col("node").alias("a"), F.col("root").alias("ra"))
    lb = local.select(F.col("node").alias("b"), F.col("root").alias("rb"))
    cross = (
        edges.where(~same)
        .select("a", "b")
        .join(la, "a", "left")
        .join(lb, "b", "left")
        .select(F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"))
    )
    glob = connected_components(cross, "a", "b", max_rounds)
    # every node: its local root (or itself), then that root's global root
    nodes = local.unionByName(
        edges.where(~same).select(F.col("a").alias("node"), F.col("a").alias("root"))
    ).unionByName(
        edges.where(~same).select(F.col("b").alias("node"), F.col("b").alias("root"))
    ).groupBy("node").agg(F.min("root").alias("root"))
    return nodes.join(glob.select(F.col("node").alias("root"), F.col("root").alias("g")), "root", "left").select(
        "node", F.coalesce("g", "root").alias("root")
    )
