"""A training mix that takes every source near its target weight.

Every document of a source is wanted the same number of times, usually not a
whole number. The fractions are rounded by *pivotal* dependent rounding: two
documents exchange probability, at random but fairly, until one of them is
certain to be in or out, and the other goes on with the rest. An exchange moves
words, not documents, so the words that a source contributes stay the same
throughout.

Documents of similar size are paired first. The one that is left of a size class
then exchanges with all smaller documents at once, so that in the end only a
small document is uncertain.

Groups of a bounded number of documents are rounded independently. What remains
of each meets the remains of other groups in the next level of a tree, until one
group per source is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from densityscan.llm.text import stored, word_count

#: Documents per group at the leaves of the tree, and groups that meet in one group of the next level.
GROUP_DOCS = 4096
FAN_IN = 64

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, docs, target`` from the sizes of documents (``source, size``).

    Sources in code point order, null last, have the ``weights`` in turn and
    share the sum of all sizes. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight. With the sources sorted by
    the level at which they are full, that common level is the highest one
    that any source sees after those before it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    named = Window.orderBy(F.asc_nulls_last("source"))
    full = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.col("weight_left")).over(every))
        .select("source", "source_size", "docs", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def pivot(part: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> None:
    """Round ``part`` in place until at most one entry is a fraction; the sum of ``part * size`` stays."""
    open_ = None
    draws = rng.random(len(part))
    for k in np.flatnonzero((part > 0) & (part < 1)):
        if open_ is None:
            open_ = k
            continue
        i, j = open_, k
        give = min(part[i] * size[i], (1 - part[j]) * size[j])
        take = min(part[j] * size[j], (1 - part[i]) * size[i])
        if draws[k] * (give + take) >= take:
            i, j, give = i, j, give
        else:
            i, j, give = j, i, take
        # i gives to j: one of them ends at exactly 0 or 1
        empties = part[i] * size[i] <= (1 - part[j]) * size[j]
        part[i], part[j] = (0.0, part[j] + give / size[j]) if empties else (part[i] - give / size[i], 1.0)
        part[[i, j]] = np.where(np.abs(part[[i, j]] - part[[i, j]].round()) < 1e-9, part[[i, j]].round(), part[[i, j]])
        open_ = next((x for x in (i, j) if 0 < part[x] < 1), None)


def exchange(part: np.ndarray, size: np.ndarray, k: int, others: np.ndarray, draw: float) -> None:
    """The pivotal step between document ``k`` and all ``others`` at once, which change in proportion.

    Afterwards ``k`` is certain to be in or out, or all the others are.
    """
    held, free = (part * size)[others].sum(), ((1 - part) * size)[others].sum()
    give, take = min(part[k] * size[k], free), min((1 - part[k]) * size[k], held)
    if draw * (give + take) < take:
        part[others] += (1 - part[others]) * (give / free)
        part[k] -= give / size[k]
    else:
        part[others] *= 1 - take / held
        part[k] += take / size[k]
    settled = np.abs(part - part.round()) < 1e-9
    part[settled] = part[settled].round()


def _round_group(group: pd.DataFrame, level: int, last: bool) -> pd.DataFrame:
    group = group.sort_values(["size", "spot", "id"], ignore_index=True)
    source = group["source"].iloc[0]
    seed = [level, int(group["chunk"].iloc[0]), zlib.crc32(str(source).encode()), source is None]
    rng = np.random.default_rng(seed)
    part, size = group["part"].to_numpy(float).copy(), group["size"].to_numpy(float)
    blank = size == 0
    part[blank] = rng.random(blank.sum()) < part[blank]
    classes = np.frexp(size)[1]
    for c in np.unique(classes[~blank])[::-1]:  # what is left of a class goes to the smaller documents
        own = classes == c
        values = part[own]
        pivot(values, size[own], rng)
        part[own] = values
        fraction = (part > 0) & (part < 1)
        smaller = fraction & (classes < c) & ~blank
        for k in np.flatnonzero(fraction & own):
            if smaller.any():
                exchange(part, size, k, smaller, rng.random())
    if last:  # the largest first, each against the error so far
        error = 0.0
        for k in np.flatnonzero((part > 0) & (part < 1))[::-1]:
            up, down = error + (1 - part[k]) * size[k], error - part[k] * size[k]
            part[k], error = (1.0, up) if abs(up) < abs(down) else (0.0, down)
    return group.assign(part=part)


def _rounding(level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda group: _round_group(group, level, last)


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """``id, spot, size, source_size, target, copies`` for every row of ``docs``.

    ``copies`` is how often the mix takes the document: its target share,
    rounded up or down. ``spot`` is the hash of the text. A document's size is
    its number of words, 0 for null; rows without words take part with the
    chance of their source but carry no weight, and a source without any word
    is taken once. A null source is a source of its own. Groups depend on the
    data alone, so reruns agree. An empty table gives an empty result.
    """
    id_type = docs.select(doc_id).schema[0].dataType
    rows = stored(
        docs.select(
            F.col(doc_id).cast("string").alias("id"),  # as text, since pandas rounds large ids next to a null
            F.xxhash64(text).alias("spot"),
            F.col(source).cast("string").alias("source"),
            word_count(F.col(text)).alias("size"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(rows), "source-targets").withColumnRenamed("source", "name")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    chunks = F.ceil(F.col("docs") / GROUP_DOCS)
    open_ = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", F.floor(wanted + 1e-9))
        .withColumn("part", F.greatest(F.lit(0.0), wanted - F.col("whole")))
        .withColumn("chunk", F.pmod(F.xxhash64(F.col("id").cast(id_type), "spot"), chunks))
        .drop("name", "docs")
    )
    levels, most = 1, (targets.agg(F.max("docs")).first()[0] or 0) / GROUP_DOCS
    while most > 1:
        levels, most = levels + 1, most / FAN_IN
    settled = []
    for level in range(levels):
        last = level == levels - 1
        group = F.lit(0) if last else F.floor(F.col("chunk") / (FAN_IN**level))
        grouped = open_.withColumn("chunk", group.cast("long"))
        done = stored(grouped.groupBy("source", "chunk").applyInPandas(_rounding(level, last), grouped.schema), f"rounded-{level}")
        fraction = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(done.where(~fraction))
        open_ = done.where(fraction)
    return reduce(DataFrame.unionByName, settled).select(
        F.col("id").cast(id_type).alias("id"),
        *("spot", "size", "source_size", "target"),
        (F.col("whole") + F.col("part")).cast("int").alias("copies"),
    )
