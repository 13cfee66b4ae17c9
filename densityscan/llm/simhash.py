"""Near-duplicate documents by SimHash, found with vantage-point trees.

Texts become 64-bit fingerprints; fingerprints within a few bits of each other
are linked, and linked documents form components.

A vantage-point tree splits points by their distance from a chosen point; the
triangle inequality tells which side of a split can hold a neighbour. On whole
64-bit fingerprints almost every distance is near 32, so a search within 3 bits
would enter both sides of most splits. The trees therefore index *halves*: two
fingerprints within ``2 r + 1`` bits have a half within ``r`` bits. The upper
levels of each tree cut the fingerprints into shards; a fingerprint lives in one
shard and visits the few others that its radius overlaps. Each shard continues
the tree down to small leaves and compares whole fingerprints there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.llm.text import stored
from densityscan.operators.components import connected_components, local_components

SEED = 42
HALF = np.uint64(0xFFFFFFFF)

#: Fingerprints per shard, sampled fingerprints per shard to fit the tree, and the most levels cut into shards.
SHARD_SIZE = 4096
SAMPLE_PER_SHARD = 64
MAX_LEVELS = 16
#: A leaf is searched by comparing every query with every resident, this many pairs at a time.
LEAF_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(shingle, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle: int) -> Column:
    """The fingerprint of ``docs[text]`` as a signed long."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of_batches, "long")(docs[text])


class VantageTree:
    """The upper levels of a vantage-point tree over 32-bit values, as arrays in heap order.

    Node ``i`` has children ``2 i + 1`` (within the radius) and ``2 i + 2``.
    """

    def __init__(self, sample: np.ndarray, levels: int, seed: int):
        rng = np.random.default_rng(seed)
        self.levels = levels
        self.points = rng.integers(0, 1 << 32, (1 << levels) - 1, dtype=np.uint64)
        self.radii = np.full((1 << levels) - 1, 16)
        inside = {0: np.sort(sample)}
        for node in range(len(self.points)):
            here = inside.pop(node, sample[:0])
            if len(here):
                self.points[node] = here[rng.integers(len(here))]
                apart = np.bitwise_count(here ^ self.points[node])
                self.radii[node] = int(np.median(apart))
                near = apart <= self.radii[node]
                inside |= {2 * node + 1: here[near], 2 * node + 2: here[~near]}

    def shards(self, halves: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, shard)`` for every shard that can hold a value within ``radius`` of the row's."""
        rows, nodes = np.arange(len(halves)), np.zeros(len(halves), np.int64)
        for _ in range(self.levels):
            apart = np.bitwise_count(halves[rows] ^ self.points[nodes]).astype(np.int64)
            near, far = apart - radius <= self.radii[nodes], apart + radius > self.radii[nodes]
            rows, nodes = np.concatenate([rows[near], rows[far]]), np.concatenate([2 * nodes[near] + 1, 2 * nodes[far] + 2])
        return rows, nodes


def _search(homes: np.ndarray, queries: np.ndarray, shift: np.uint64, radius: int, bits: int, found: list, depth: int = 0) -> None:
    """Append the pairs within ``bits`` between ``queries`` and ``homes`` that a half within ``radius`` reveals."""
    if not len(homes) or not len(queries):
        return
    if len(homes) * len(queries) > LEAF_PAIRS and depth < 40:
        halves, asked = homes >> shift & HALF, queries >> shift & HALF
        point = halves[(depth * 7919) % len(halves)]
        apart, away = np.bitwise_count(halves ^ point).astype(int), np.bitwise_count(asked ^ point).astype(int)
        middle = int(np.median(apart))
        near = apart <= middle
        if near.all():
            middle -= 1
            near = apart <= middle
        if near.any():
            _search(homes[near], queries[away - radius <= middle], shift, radius, bits, found, depth + 1)
            _search(homes[~near], queries[away + radius > middle], shift, radius, bits, found, depth + 1)
            return
    step = max(1, LEAF_PAIRS // len(homes))
    for start in range(0, len(queries), step):
        block = queries[start : start + step]
        q, h = np.nonzero(np.bitwise_count(block[:, None] ^ homes[None, :]) <= bits)
        other = block[q] != homes[h]
        found.append(pd.DataFrame({"a": block[q[other]].view(np.int64), "b": homes[h[other]].view(np.int64)}))
        if sum(map(len, found)) > LEAF_PAIRS:  # keep a spanning forest of what is linked so far
            found[:] = [_forest(found)]


def _forest(found: list) -> pd.DataFrame:
    linked = local_components(pd.concat(found))
    return linked[linked.node != linked.root].rename(columns={"node": "a", "root": "b"})


def hamming_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that connect all values of ``prints`` (distinct longs, ``fingerprint``) within ``bits``.

    The links of a shard are a spanning forest of its pairs, so a crowd of
    near-equal fingerprints costs one link each.
    """
    radius = bits // 2
    n = max(1, prints.count())
    levels = min(MAX_LEVELS, max(0, math.ceil(math.log2(n / SHARD_SIZE))))
    # the driver fits the trees on a bounded sample, at most about 2 * SAMPLE_PER_SHARD << MAX_LEVELS values
    picked = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, n // (SAMPLE_PER_SHARD << levels)))) == 0)
    sample = picked.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64) if levels else np.zeros(0, np.uint64)
    trees = [VantageTree(sample >> np.uint64(shift) & HALF, levels, shift) for shift in (0, 32)]

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for half, tree in enumerate(trees):
                halves = values.view(np.uint64) >> np.uint64(32 * half) & HALF
                _, home = (x[np.argsort(rows)] for rows, x in [tree.shards(halves, 0)] for x in (rows, x))
                rows, shard = tree.shards(halves, radius)
                yield pd.DataFrame(
                    {"half": half, "shard": shard, "fingerprint": values[rows], "home": home[rows] == shard}
                )

    def links(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        found: list = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        _search(values[shard["home"].to_numpy()], values, np.uint64(32 * int(key[0])), radius, bits, found)
        return _forest(found)

    placed = prints.mapInPandas(visits, "half int, shard long, fingerprint long, home boolean")
    return placed.groupBy("half", "shard").applyInPandas(links, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, bits: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Words are split at ASCII white space, A to Z count as a to z, and a text
    of fewer words than ``shingle`` is one shingle. Null, empty and blank texts
    have fingerprint 0 and link like any other. ``component_id`` is the smallest
    id that links of at most ``bits`` bits reach, the row's own included; null
    ids take part and are never the smallest unless all are null. Repeated rows
    stay, and an empty table gives an empty result.
    """
    prints = stored(
        docs.select(F.col(doc_id).alias("doc_id"), with_fingerprint(docs, text, shingle).alias("fingerprint")),
        "fingerprints",
    )
    smallest = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = hamming_links(smallest.select("fingerprint"), bits)
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    linked = roots.join(smallest, "fingerprint")
    members = linked.join(linked.groupBy("root").agg(F.min("first").alias("lowest")), "root").select("fingerprint", "lowest")
    # stored, so that the last join reads two plain tables and Spark can split a fingerprint that many rows share
    classes = stored(
        smallest.join(members, "fingerprint", "left").select(
            "fingerprint", F.coalesce("lowest", "first").alias("component_id")
        ),
        "fingerprint-classes",
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
