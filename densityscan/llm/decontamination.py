"""Test items of benchmarks inside documents, by size-partitioned MinHash containment.

An item is *contained* when a document has at least ``threshold`` of its
distinct five-word shingles; an item of fewer words is one shingle as a whole. Documents are far longer than items, so the
similarity of the two sets says little; what counts is how much of the item is
there. Items are partitioned by size. In each partition an item is represented
by its ``k`` smallest shingle hashes (a bottom-k MinHash sketch), with ``k`` one
more than the shingles an item of that size may lack. A document that contains
an item therefore always holds a value of its sketch, and no match is missed.
Candidates are then verified by counting the shingles they really share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from densityscan.llm.text import stored

SHINGLE = 5
THRESHOLD = 0.8

#: Size of the bit map of item shingles that every task gets: 2 ** 26 bits, 8 MB, for any number of items.
MAP_BITS = 26

#: Bytes of text hashed at a time.
BLOCK = 1 << 21

# Odd multipliers: the base of the polynomial word hash, and of the mix of the words in a shingle.
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def normalized(text: Column) -> Column:
    """Lower-cased letters and digits; everything between them is one space."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")


def word_count(text: Column) -> Column:
    """Words of a text as they are compared."""
    return F.regexp_count(normalized(text), F.lit("[^ ]+"))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


class ShingleHasher:
    """Hashes all word shingles of many space-separated texts at once."""

    def __init__(self, width: int = SHINGLE):
        self.width = width
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(text, hash)`` of each shingle; text ``i`` is ``data[starts[i]:starts[i + 1]]``, in UTF-8."""
        if len(self.up) <= len(data):
            n = max(BLOCK, len(data)) + 1
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        letter = np.append(data != 32, False)
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        first[starts[:-1]] = letter[starts[:-1]]
        begin = np.flatnonzero(first)
        last = letter[:-1] & ~letter[1:]
        last[starts[1:][starts[1:] > starts[:-1]] - 1] |= letter[starts[1:][starts[1:] > starts[:-1]] - 1]
        end = np.flatnonzero(last) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=total[1:])
        word = _mixed((total[end] - total[begin]) * self.down[begin])
        text = np.searchsorted(starts, begin, side="right") - 1
        n = max(0, len(word) - self.width + 1)
        mixed = np.zeros(n, np.uint64)
        for i in range(self.width):
            mixed = mixed * np.uint64(_BASE) + word[i : i + n]
        whole = text[:n] == text[self.width - 1 :][:n]
        return text[:n][whole], _mixed(mixed[whole])


def shingles(rows: DataFrame, key: str, text: str, short: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """``key, shingle``: the distinct shingle hashes of every text; with ``wanted``, those on that bit map.

    Without ``wanted``, a text of fewer than five words is one shingle. With it, shingles of as
    many words as ``short`` lists are looked up too.
    """
    spark = rows.sparkSession
    schema = rows.select(key)
    bits = None if wanted is None else spark.sparkContext.broadcast(wanted)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [ShingleHasher(width) for width in [*short, SHINGLE]]
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string())
            _, offsets, data = texts.buffers()
            if not len(texts) or data is None:
                continue
            offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(data, np.uint8)
            row = 0
            while row < len(texts):
                stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1)
                parts = []
                for hasher in hashers:
                    text, found = hasher(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
                    if bits is None and hasher.width < SHINGLE:  # a text with one shingle of this width has no other word
                        alone = np.bincount(text, minlength=stop - row)[text] == 1
                        text, found = text[alone], found[alone]
                    parts.append((text, found))
                text, found = (np.concatenate(p) for p in zip(*parts))
                if bits is not None:
                    spot = found >> np.uint64(64 - MAP_BITS)
                    hit = bits.value[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 == 1
                    text, found = text[hit], found[hit]
                pairs = np.unique(np.stack([text.astype(np.uint64), found], axis=1), axis=0) if len(text) else np.zeros((0, 2), np.uint64)
                keys = batch.column(0).take(pa.array(pairs[:, 0].astype(np.int64) + row))
                yield pa.RecordBatch.from_arrays([keys, pa.array(pairs[:, 1].view(np.int64))], names=["key", "shingle"])
                row = stop

    kind = schema.schema[0].dataType.simpleString()
    return rows.select(F.col(key), normalized(F.col(text)).alias("text")).mapInArrow(hashed, f"key {kind}, shingle long")


def bit_map(hashes: DataFrame) -> np.ndarray:
    """Bit map of the leading bits of ``hashes.shingle``; its size does not depend on their number."""
    spot = F.shiftrightunsigned("shingle", 64 - MAP_BITS) + 1  # Spark's bit maps count from 1
    parts = (
        hashes.select(spot.alias("spot"))
        .groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    )
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    size = 4096
    for part in parts.toLocalIterator():
        start = (part.bucket - 1) * size
        out[start : start + size] |= np.frombuffer(part.bits, np.uint8)
    return out


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment`` for every item that a document contains.

    Case and punctuation don't count. Items of fewer than five words are found
    where all their words follow each other; null and empty texts hold nothing. Documents
    or items with the same id count as one text; rows with a null id are left
    out. Other columns are ignored, and an empty table on either side gives an
    empty result.
    """
    named = items.where(F.col(item_id).isNotNull())
    sizes = named.select(word_count(F.col(text)).alias("n")).where(F.col("n").between(1, SHINGLE - 1)).distinct()
    short = sorted(r.n for r in sizes.collect())  # four sizes at most
    parts = stored(shingles(named, item_id, text, short).distinct(), "item-shingles")
    n = parts.groupBy("key").agg(F.count("*").alias("n"))
    sized = stored(parts.join(n, "key"), "sized-items")
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1  # of the item's size partition
    sketches = (
        sized.withColumn("k", F.floor(largest * (1 - threshold) + 1e-9) + 1)
        .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("shingle")))
        .where(F.col("place") <= F.col("k"))
        .select(F.col("key").alias("item"), "shingle")
    )
    held = stored(
        shingles(docs.where(F.col(doc_id).isNotNull()), doc_id, text, short, bit_map(parts)).distinct(), "held-shingles"
    )
    pairs = held.join(sketches, "shingle").select("key", "item").distinct()
    shared = (
        pairs.join(held, "key")
        .join(sized.withColumnRenamed("key", "item"), ["item", "shingle"])
        .groupBy("key", "item")
        .agg(F.count("*").alias("n_shared"), F.first("n").alias("n_shingles"))
    )
    return shared.where(F.col("n_shared") >= F.col("n_shingles") * threshold - 1e-9).select(
        F.col("key").alias("doc_id"),
        F.col("item").alias("item_id"),
        "n_shared",
        "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )
