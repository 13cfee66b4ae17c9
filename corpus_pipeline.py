"""From raw documents to a sharded training corpus, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns documents. :func:`run` writes every stage's result
as Parquet in the shared checkpoint folder and starts the next from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.llm.decontamination import SHINGLE, contained_items, word_count
from densityscan.llm.mixing import mix_sources
from densityscan.llm.quality import judge_quality
from densityscan.llm.sharding import shard_rows
from densityscan.llm.simhash import near_duplicates
from densityscan.llm.text import read_table, stored

SHARDS = 24


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Ids may be null or repeated: a document is known by its id and its text, and
    a null id comes after all others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("spot"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    groups = near_duplicates(rows, shingle=3, bits=3, doc_id="key", text="doc.text")
    first = groups.groupBy("component_id").agg(F.count("*")).select(F.col("component_id").alias("first_key"))
    return rows.join(first, F.col("key") == F.col("first_key"), "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of a benchmark. Equal texts are searched once.

    Items of fewer than five words are left out: clean documents hold such phrases too.
    """
    items = read_table(spark, sf_dir, "benchmark").where(word_count(F.col("text")) >= SHINGLE)
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contained_items(texts, items).select("doc_id").distinct()
    return docs.join(leaks.withColumnRenamed("doc_id", "leak"), F.xxhash64("text") == F.col("leak"), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target weight.

    Rows equal in id and text share their copies evenly, rounded up.
    """
    taken = (
        mix_sources(docs)
        .groupBy("id", "spot")
        .agg(F.ceil(F.avg("copies")).cast("int").alias("copies"))
        .where(F.col("copies") > 0)
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_spot"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_spot") == F.col("spot"))
    return rows.join(taken, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, replacing columns of these names: a place in shards of near-equal bytes."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    return shard_rows(docs.drop("shard", "slot"), "doc_id", size, SHARDS).select("doc.*", "shard", "slot")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
