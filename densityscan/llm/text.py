"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.runtime import scratch_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only. Pure ASCII text takes the fast built-in path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from the files: nothing before them runs twice, and a
    lost executor does not cost the work that led to them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_sha256(pieces: DataFrame, key: str, order: Sequence[str], piece: str, separator: str) -> DataFrame:
    """``key, sha256``: the hash of each key's pieces, joined in order with ``separator``.

    The rows of a key pass through one task one by one, already sorted, so
    that no list of them is ever held. Keys are not null.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for value, text in zip(batch["key"].tolist(), batch["piece"].tolist()):
                if state is None or value != last:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = value, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode())
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if state is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["key", "sha256"])

    kind = pieces.schema[key].dataType.simpleString()
    at = [f"at{i}" for i in range(len(order))]
    rows = pieces.select(F.col(key).alias("key"), *[F.col(c).alias(a) for c, a in zip(order, at)], F.col(piece).alias("piece"))
    placed = rows.repartition("key").sortWithinPartitions("key", *at).select("key", "piece")
    return placed.mapInPandas(hashes, f"key {kind}, sha256 string").withColumnRenamed("key", key)
