"""Balanced shards from a consistent-hash ring with bounded loads.

The ring has a fixed number of positions. Every shard stands at many of them
(virtual nodes), and a row belongs to the first shard at or after the position
of its key. A shard takes rows until it holds its fair part of all bytes; rows
that find it full continue clockwise to the next shard with room. Loads are
therefore near equal, and a change of the number of shards moves few rows.

Placement works on the *ledger*: bytes and rows per ring position. It never has
more than ``POSITIONS`` rows, whatever the size of the data, so the rounds that
pass on the overflow cost the same for any input, and the final join of rows
with their position's shard can broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from densityscan.llm.text import stored
from densityscan.runtime import cut_lineage

POSITIONS = 1 << 16
VIRTUAL_NODES = 128

#: Positions of at least the largest one's size divided by this are placed together.
CLASS = 8
#: A shard that must exceed its fair part is at most this many positions above the lightest one.
LEEWAY = 1.25
#: Positions up to this share of a shard's fair part are small.
SMALL = 0.001


def _ring(shards: DataFrame) -> DataFrame:
    """``spot, next, node``: the first of ``shards`` at or after every ring position, and where it stands."""
    nodes = (
        shards.select("shard", F.explode(F.sequence(F.lit(1), F.lit(VIRTUAL_NODES))).alias("node"))
        .groupBy(F.pmod(F.xxhash64("shard", "node"), F.lit(POSITIONS)).alias("spot"))
        .agg(F.min("shard").alias("shard"))
        .select("spot", F.struct(F.col("shard"), F.col("spot").alias("node")).alias("own"))
    )
    # walked from the top down, the last node seen is the first one clockwise
    ahead = Window.orderBy(F.desc("spot")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest = nodes.select(F.min_by("own", "spot").alias("lowest"))
    every = shards.sparkSession.range(POSITIONS).select(F.col("id").alias("spot"))
    return (
        every.join(nodes, "spot", "left")
        .withColumn("ahead", F.last("own", ignorenulls=True).over(ahead))
        .select("spot", F.coalesce("ahead", lowest.scalar()).alias("found"))
        .select("spot", F.col("found.shard").alias("next"), "found.node")
    )


def place(ledger: DataFrame, n_shards: int) -> DataFrame:
    """``position, bytes, n, shard`` for every ring position of ``ledger`` (``position, bytes, n``).

    In each round the largest positions without a shard ask the next shard that
    has room for any of them. It takes them by size until the next one would
    exceed its fair part of all bytes; the others go on clockwise from there.
    If no shard has room, the lightest ones may exceed their part by what that
    takes, so every round places something. Small positions come last, all
    together, and fill each shard until it has its part.
    """
    spark = ledger.sparkSession
    shards = spark.range(n_shards).select(F.col("id").cast("int").alias("shard"))
    fair = (ledger.agg(F.sum("bytes")).first()[0] or 0) / n_shards
    placed = ledger.withColumns({"shard": F.lit(None).cast("int"), "spot": F.col("position")})
    waits = F.col("shard").isNull()
    while (most := placed.where(waits).agg(F.max("bytes")).first()[0]) is not None:
        loads = shards.join(placed.groupBy("shard").agg(F.sum("bytes").alias("load")), "shard", "left").select(
            F.col("shard").alias("next"), F.coalesce("load", F.lit(0)).alias("load")
        )
        small = most <= fair * SMALL
        limit = fair + most if small else max(fair, loads.agg(F.min("load")).first()[0] + most * LEEWAY)
        room = loads.where((F.col("load") <= fair) & (F.col("load") + most <= limit))
        earlier = (
            Window.partitionBy("next")
            .orderBy(F.desc("bytes"), "position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        before = F.col("load") + F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
        asks = waits & (F.col("bytes") >= (0 if small else most // CLASS))
        asked = (
            placed.where(asks)
            .drop("shard")
            .join(_ring(room.select(F.col("next").alias("shard"))), "spot")
            .join(room, "next")
            .withColumn("shard", F.when((before <= fair) & (before + F.col("bytes") <= limit), F.col("next")))
            .withColumn("spot", F.pmod(F.col("node") + 1, F.lit(POSITIONS)))
        )
        placed = cut_lineage(placed.where(~asks).unionByName(asked.select(*placed.columns)).coalesce(1))
    return placed.drop("spot")


def shard_rows(rows: DataFrame, key: str, size: Column, n_shards: int) -> DataFrame:
    """Every input row as struct ``doc``, with its ``size``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Rows of one key
    share a ring position and so a shard; a row with a null key stands where
    the hash of its other columns puts it. Equal rows get different slots. An
    empty table gives an empty result.
    """
    spot = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    spots = rows.select(F.struct("*").alias("doc"), size.cast("long").alias("size"), spot.alias("spot")).withColumn(
        "position", F.pmod("spot", F.lit(POSITIONS))
    )
    ledger = stored(
        spots.groupBy("position").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "ring-ledger"
    )
    earlier = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    homes = place(ledger, n_shards).select(
        "position", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("position").orderBy("spot", "size")
    return (
        spots.withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(homes), "position")
        .select("doc", "size", "shard", (F.col("start") + F.col("nth")).alias("slot"))
    )
