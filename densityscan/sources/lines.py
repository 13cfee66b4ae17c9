"""Numbered lines of the text files in a folder, whatever their size.

Spark splits large files among tasks, so no task knows how many lines come
before its own. The lines of each part are counted first; a file's parts in order
then give every line its number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from densityscan.runtime import cut_lineage

#: Bits of a line id that hold the line's number; the others hold the file's.
LINE_BITS = 40


def _below(folder: str) -> Column:
    """Path of the current file below ``folder``."""
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.split(whole, re.escape(root), 2)[1]


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, path`` of every file below ``folder`` that holds at least a byte. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(_below(folder).alias("file_name"), "path")


def read_lines(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """``line_id, file_name, line_no, line`` of all files below ``folder``, or of those among them in ``paths``.

    ``file_name`` is the path below the folder, ``line_no`` counts from 1, and
    only a newline ends a line. ``line_id`` is unique and non-negative; it stays
    the same as long as the files read together do.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths or folder)
    # written once: another read could split the files differently
    rows = cut_lineage(
        text.select(
            _below(folder).alias("file_name"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        )
    )
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("file_name", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.withColumn("skip", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
    files = parts.groupBy("file_name").agg(F.count("*").alias("parts"))
    files = files.select("file_name", F.row_number().over(Window.orderBy("file_name")).alias("file_no"))
    number = F.col("at") + F.col("skip")
    return rows.join(parts.join(files, "file_name").select("file_name", "start", "skip", "file_no"), ["file_name", "start"]).select(
        (F.shiftleft(F.col("file_no").cast("long"), LINE_BITS) + number).alias("line_id"),
        "file_name",
        number.alias("line_no"),
        "line",
    )
