"""Ready-made text jobs over a folder of Parquet tables: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densityscan.llm.decontamination import contained_items
from densityscan.llm.exact_dedup import exact_duplicates
from densityscan.llm.language import learn_profiles, predict_language
from densityscan.llm.line_dedup import drop_shared_lines
from densityscan.llm.mixing import mix_sources
from densityscan.llm.pii import KINDS, personal_data, train_tagger
from densityscan.llm.quality import judge_quality
from densityscan.llm.sharding import shard_rows
from densityscan.llm.simhash import near_duplicates
from densityscan.llm.text import read_table

SHARDS = 24


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = judge_quality(docs, carry=("doc_id", "lang", "source"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in 24 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).alias("n_bytes"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id", F.col("n_bytes") + 8, SHARDS).select(
        "doc.doc_id",
        "size",
        "doc.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, bits=3)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(profiles, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with target weights per source takes."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the exact places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(train_tagger(docs), F.col("text")).alias("p"))
    return found.select(
        "doc_id",
        *[F.regexp_count("p.spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2("p.base", 256).alias("base_sha256"),
        "p.spans",
    )
