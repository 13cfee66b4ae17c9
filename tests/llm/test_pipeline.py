"""The corpus stages on made-up documents: no document gets lost, whatever its id."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from densityscan.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, doc string, size int, key string"
LARGE = 2**62


def prose(rng, words=60):
    stems = ["river", "stone", "market", "window", "letter", "garden", "winter", "bridge", "silver", "voice", "corner", "paper"]
    return " ".join(rng.choice(stems) + rng.choice(["", "s", "ing", "ed", "ly"]) + str(rng.randint(0, 99)) for _ in range(words)) + "."


@pytest.fixture()
def folder(spark, out_dir):
    rng = random.Random(3)
    rows = [(LARGE + k, prose(rng), "en", "ab"[k % 2]) for k in range(60)]
    rows += [(None, prose(rng), "en", None), (None, prose(rng), None, "a"), (LARGE, prose(rng), "en", "a"), rows[5]]
    rows += [(7, None, "en", "a"), (8, "", "en", "b")]
    rows = [(*r, len(r[1] or ""), "clash", 1, "clash") for r in rows]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{out_dir}/documents.parquet")
    leak = [(1, rows[9][1]), (2, None)]
    spark.createDataFrame(leak, "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    return out_dir


def test_large_ids_next_to_nulls(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs).collect()
    assert Counter(r.id for r in mixed) == Counter(r.doc_id for r in docs.collect())


def test_every_stage_keeps_whole_rows(spark, folder):
    """Each stage returns rows of its input, with all columns; the last adds a place."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[: len(docs.columns)] == docs.columns, name
        found = {tuple(r)[: len(docs.columns)] for r in out.collect()}
        assert found <= known, name
        assert len(found) >= (40 if name == "source mix" else 55), name  # the mix may take a source in part
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_documents_survive_all_stages(spark, folder):
    """Only blank texts, the leak and what the mix leaves out are missing."""
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    out = [tuple(r) for r in corpus_pipeline.run(spark, folder).collect()]
    kept = {r[:2] for r in out}
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    assert leak not in {text for _, text in kept}
    wanted = {r[:2] for r in docs if r[1] and r[1] != leak}
    assert kept <= wanted
    assert len(kept) > 0.3 * len(wanted)
    assert sorted(r[-1] for r in out if r[-2] == out[0][-2]) == list(range(sum(r[-2] == out[0][-2] for r in out)))
