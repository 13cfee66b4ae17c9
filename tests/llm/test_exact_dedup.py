"""Exact copies against a dictionary of texts, on made-up documents."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from densityscan.llm.exact_dedup import chunk_id, chunks, exact_duplicates, one_spaced

SENTENCES = "A made-up sentence. Long enough to be cut! Many times over? But always alike. "


def documents(spark):
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", " a b", "é" * 20_000, "é" * 20_001, SENTENCES * 400, "x" + SENTENCES * 400]
    texts += [SENTENCES.replace(" ", " \n") * 400, "a b", SENTENCES * 400 + "z"]
    rows = [(k + 1, t) for k, t in enumerate(texts)] + [(2, ""), (None, "a b"), (None, "alone"), (None, "alone"), (2**62 + 1, "alone?")]
    return rows, spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, row int, recipe string")


def check(rows, found):
    groups = defaultdict(list)
    plain = lambda t: re.sub("[ \t-\r]+", " ", t or "")
    for doc, text in rows:
        groups[plain(text)].append(doc)
    got = found.collect()
    assert sorted((r.doc_id or 0, r.text_sha256) for r in got) == sorted(
        (d or 0, hashlib.sha256(plain(t).encode()).hexdigest()) for d, t in rows
    )
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((d for d in ids if d is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups)


def test_equal_texts(spark):
    rows, df = documents(spark)
    check(rows, exact_duplicates(df))
    assert exact_duplicates(df.limit(0)).count() == 0


def test_identifiers_are_verified(spark):
    """Identifiers that different chunks share are thrown away."""
    rows, df = documents(spark)
    weak = lambda chunk, draw: chunk_id(chunk, draw) if draw > 1 else F.length(chunk)
    check(rows, exact_duplicates(df, identify=weak))


def test_chunks_are_the_text(spark):
    _, df = documents(spark)
    text = one_spaced(F.col("text"))
    cut = df.select(text.alias("text"), chunks(text).alias("chunks"))
    assert cut.where(F.array_join("chunks", "") != F.col("text")).isEmpty()
    assert cut.where(F.exists("chunks", lambda c: F.length(c) > 8193)).isEmpty()
    # a shifted text soon has the same chunks again
    a, b = (set(r.chunks) for r in cut.where("length(text) > 30000").limit(2).collect())
    assert len(a & b) > 0
