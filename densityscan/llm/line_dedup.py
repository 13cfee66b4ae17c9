"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

The index of lines is a set of *runs*: Parquet tables ``(k1, k2, docs)`` sorted
by line hash, with the number of documents that hold the line. A batch of
documents adds one run at level 0. When a level has ``FANOUT`` runs they are
merged into one run of the next level, so a line is rewritten only
logarithmically often and few runs have to be read. Documents are cleaned by a
merge anti-join of their line hashes with the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.llm.text import SPACES, ascii_lower, let, stored

FANOUT = 4


def line_key(line: Column) -> Column:
    """What makes two lines the same: outer white space and the case of A to Z don't count."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


class LineRuns:
    """Levelled sorted runs of line hashes; a line's counts are the sum over all runs."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch (``doc, k1, k2``, a row per line) of documents that no earlier batch held."""
        counts = lines.distinct().groupBy("k1", "k2").agg(F.count("*").alias("docs"))
        self._put(0, counts)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("k1", "k2"), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, _merged(full))

    def shared(self, min_docs: int) -> DataFrame | None:
        """Hashes of the lines found in at least ``min_docs`` documents; none before the first batch."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs).where(F.col("docs") >= min_docs).select("k1", "k2") if runs else None


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("k1", "k2").agg(F.sum("docs").alias("docs"))


def line_hashes(docs: DataFrame, doc_id: str, text: str, min_chars: int, batches: int) -> DataFrame:
    """``doc, pos, k1, k2, batch``: every line of every document with its 128-bit hash.

    ``doc`` is the document's id and text hash. Lines whose key is shorter than
    ``min_chars`` have null hashes: they are in no run and never match one.
    """
    key = line_key(F.col("line"))
    lines = docs.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("h")).alias("doc"),
        F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("pos", "line"),
    )
    return lines.select("doc", "pos", F.when(F.length(key) >= min_chars, key).alias("key")).select(
        "doc",
        "pos",
        F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("k1"),
        F.when(F.col("key").isNotNull(), F.xxhash64(F.lit(1), "key")).alias("k2"),
        F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch"),
    )


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every input row as struct ``doc``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line is dropped in every document if at least ``min_docs`` documents hold
    it. Documents join the runs in ``batches``, and are cleaned once all are in.
    A null text is one empty line. Rows equal in id and text are one document
    and get the same result; an empty table gives an empty result.
    """
    lines = stored(line_hashes(docs, doc_id, text, min_chars, batches), "line-hashes", ("batch",))
    runs = LineRuns(docs.sparkSession)
    for batch in range(batches):
        runs.add(lines.where((F.col("batch") == batch) & F.col("k1").isNotNull()).select("doc", "k1", "k2"))
    # stored, so that the join reads two plain tables and Spark can split a line that many documents hold
    shared = stored(runs.shared(min_docs), "shared-lines")
    kept = (
        lines.join(shared, ["k1", "k2"], "left_anti")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("pos")).alias("kept"))
        .select(F.col("doc.id").alias("id"), F.col("doc.h").alias("h"), "kept")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_key"), F.xxhash64(text).alias("text_hash"))
    all_lines = F.split(F.coalesce(F.col("doc")[text], F.lit("")), "\n")
    keep = F.coalesce("kept", F.array().cast("array<int>"))
    return (
        rows.join(kept, F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h")), "left")
        .select(
            "doc",
            let(
                all_lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("n"),
                    F.array_join(F.transform(keep, lambda i: F.get(x, i)), "\n").alias("text"),
                ),
            ).alias("out"),
            F.size(keep).alias("n_kept"),
        )
        .select("doc", F.col("out.n").alias("n_lines"), (F.col("out.n") - F.col("n_kept")).alias("n_dropped"), F.col("out.text").alias("kept_text"))
    )
