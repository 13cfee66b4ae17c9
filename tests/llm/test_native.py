"""Chats, quality rules, line removal, shards and URL lists against plain Python on small made-up rows."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from densityscan.llm.chat import CONTROL, format_chats, loss_text, read_turns
from densityscan.llm.line_dedup import LineRuns, drop_shared_lines
from densityscan.llm.quality import judge_quality
from densityscan.llm.sharding import shard_rows
from densityscan.llm.url_filters import filter_urls, url_keys

DOCS = "doc_id long, text string, lang string, source string, doc string, shard int"


def doc_rows(texts):
    return [(k, t, "en", "a", "clash", 7) for k, t in enumerate(texts)]


def test_chat_round_trip(spark):
    """Turns come back exactly, whatever control strings the made-up texts hold."""
    rng = random.Random(1)
    pieces = [*CONTROL, "\\", "<", "[", "\n", "%0A", "%", "a", "é", "<\\s>", ""]
    rows = []
    for conv in [*range(30), None]:
        for turn in [*range(rng.randint(1, 6)), None, 0]:
            role = rng.choice(["user", "assistant", "assistant", "sys\ntem%", None])
            text = rng.choice([None, "".join(rng.choices(pieces, k=rng.randint(0, 8)))])
            rows.append((conv, turn, role, text, "extra"))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    out = format_chats(df).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")
    )
    want = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        want[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = out.collect()
    assert len(got) == len(want)
    for row in got:
        turns = [(r, t) for _, r, t in sorted(want[row.conv_id])]
        assert [tuple(t) for t in row.turns] == turns
        assert row.loss == "".join(t for r, t in turns if r == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == blocks
    assert format_chats(df.limit(0)).count() == 0


def repeated_words(words):
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {r for r, n in Counter(runs).items() if n > 1}
    return len({i + k for i, r in enumerate(runs) if r in twice for k in range(5)})


def test_quality_counts_and_verdict(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "été", "word", "and,", "house", "blue.", "sky", "tree", "a"]
    texts = [" ".join(rng.choices(vocabulary[: rng.randint(2, 10)], k=rng.randint(0, 80))) for _ in range(60)]
    texts += [" ".join(f"{w}{k}" for k, w in enumerate(rng.choices(vocabulary, k=60))) for _ in range(60)]
    texts += [None, "", " \n\t ", "a b\n a b\na b\n\n\n", "x" * 50000, "one two three " * 3000]
    texts += [" ".join(f"{w}{k}###" for k, w in enumerate(rng.choices(vocabulary, k=60)))]
    df = spark.createDataFrame(doc_rows(texts), DOCS)
    got = {r.doc.doc_id: r for r in judge_quality(df).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated, row = repeated_words(words), got[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert all(got[k].kept for k in range(60, 120) if not got[k].base_failed)
    assert not got[len(texts) - 1].kept and not got[len(texts) - 1].base_failed
    assert judge_quality(df.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, texts[70], None, None, None, None)] * 2, DOCS)
    assert [r.kept for r in judge_quality(nulls).collect()] == [True, True]


def test_small_groups_do_not_set_their_own_limits(spark):
    """Prose and junk, both made up, in groups of one to ten documents and in a table of one."""
    rng = random.Random(11)

    def text(mark):
        return " ".join(f"{rng.choice(['house', 'water', 'green'])}{k}{mark}" for k in range(60)) + "."

    groups = [("en", "large")] * 150 + [("en", "one"), ("de", "one"), (None, "one"), ("en", None), (None, None)]
    rows = [(text(""), *group) for group in groups]
    for mark in ("##", "?!)"):
        rows += [(text(mark), lang, f"only {mark}") for lang in ("en", "de", None) for _ in range(3)]
        rows += [(text(mark if k < 4 else ""), "en", f"mixed {mark}") for k in range(10)]
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    got = judge_quality(df).collect()
    assert len(got) == len(rows) and not any(r.base_failed for r in got)
    assert all(r.kept == (not re.search("[#?]", r.doc.text)) for r in got)
    for mark in ("", "##", "?!)"):
        alone = spark.createDataFrame([(text(mark), "en", "one")], df.schema)
        assert [r.kept for r in judge_quality(alone).collect()] == [not mark]


def test_shared_lines_go_everywhere(spark):
    rng = random.Random(3)
    lines = ["Terms Apply", " terms apply\t", "ÉTÉ", "été", "", "  ", *[f"line {k}" for k in range(40)]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(80)] + [None, ""]
    df = spark.createDataFrame(doc_rows(texts) + [(None, texts[0], None, None, None, None)] * 2, DOCS)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    documents = {(None, texts[0]), *enumerate(texts)}
    held = Counter(k for _, t in documents for k in {key(x) for x in (t or "").split("\n")} if k)
    got = drop_shared_lines(df, min_docs=10).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        own = (row.doc.text or "").split("\n")
        kept = [x for x in own if not key(x) or held[key(x)] < 10]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(own), len(own) - len(kept), "\n".join(kept))
    assert drop_shared_lines(df.limit(0)).count() == 0


def test_line_runs_are_compacted(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        runs.add(spark.createDataFrame([(batch, 1, 1), (batch, 1, 1), (batch, batch, 9)], "doc long, k1 long, k2 long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.shared(5).collect()] == [(1, 1)]


def test_shards_are_balanced_and_stable(spark):
    rng = random.Random(4)
    rows = [(k, rng.randint(8, 400), "x") for k in range(20000)] + [(None, 50, "y"), (None, 50, "y"), (5, 9, "z")]
    df = spark.createDataFrame(rows, "doc_id long, n int, shard string")
    got = shard_rows(df, "doc_id", F.col("n"), 8).collect()
    assert len(got) == len(rows)
    loads, slots = Counter(), defaultdict(list)
    for r in got:
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    mean = sum(loads.values()) / 8
    assert max(abs(x - mean) for x in loads.values()) < 0.03 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    home = {r["doc"].doc_id: r["shard"] for r in got}
    more = {r["doc"].doc_id: r["shard"] for r in shard_rows(df, "doc_id", F.col("n"), 9).collect()}
    assert sum(home[k] != more[k] for k in home) < 0.45 * len(home)  # a plain modulo moves eight ninths
    assert shard_rows(df.limit(0), "doc_id", F.col("n"), 8).count() == 0


def test_shards_differ_by_less_than_the_largest_row(spark):
    sizes = [1200] + [900] * 3 + [500] * 6 + [10] * 200
    df = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n int")
    loads = Counter()
    for r in shard_rows(df, "doc_id", F.col("n"), 8).collect():
        loads[r["shard"]] += r["size"]
    assert len(loads) == 8 and sum(loads.values()) == sum(sizes)
    assert max(loads.values()) - min(loads.values()) < 1200


def test_url_lists_as_of_the_fetch(spark):
    def at(day):
        return datetime(2026, 1, day)

    entries = [
        ("spam", "bad.example", at(5), True),
        ("spam", "bad.example", at(9), False),
        ("adult", "shop.example/x", at(1), True),
        ("adult", "shop.example/x", at(1), True),
        ("adult", None, at(1), True),
        ("spam", "same.example", at(3), True),
        ("spam", "same.example", at(3), False),
    ]
    urls = [
        (1, "https://www.BAD.example:80/a?b#c", at(4), []),
        (2, "https://www.BAD.example:80/a?b#c", at(5), ["spam"]),
        (2, "https://www.BAD.example:80/a?b#c", at(5), ["spam"]),
        (3, "//u:p@bad.example.", at(8), ["spam"]),
        (4, "http://bad.example/", at(9), []),
        (5, "http://notbad.example/", at(6), []),
        (6, "http://shop.example/x/y", at(6), ["adult"]),
        (7, "http://shop.example/xy", at(6), []),
        (8, "http://same.example", at(6), []),
        (9, None, at(6), []),
        (10, "no url", at(6), []),
        (11, "http://bad.example/", None, []),
    ]
    listed = spark.createDataFrame(entries, "list string, pattern string, at timestamp, listed boolean")
    pages = spark.createDataFrame([(*u[:3], "z") for u in urls], "page_id long, url string, fetched_at timestamp, list string")
    got = sorted((r.page_id, r.lists, r.blocked) for r in filter_urls(pages, listed).collect())
    assert got == [(u[0], u[3], bool(u[3])) for u in urls]
    assert filter_urls(pages, listed.limit(0)).where("blocked").count() == 0
    keys = spark.range(1).select(url_keys(F.lit("http://a.b.c/d//e?f"))).first()[0]
    assert sorted(keys) == ["a.b.c", "a.b.c/d", "a.b.c/d/e", "b.c", "c"]
