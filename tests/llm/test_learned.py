"""Near duplicates, decontamination, languages, mixing and personal data against brute force or held-out rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from densityscan.llm import simhash
from densityscan.llm.decontamination import contained_items
from densityscan.llm.language import learn_profiles, predict_language, ranked
from densityscan.llm.mixing import mix_sources, source_targets
from densityscan.llm.pii import KINDS, pattern_spans, personal_data, train_tagger
from densityscan.llm.simhash import fingerprint, hamming_links, near_duplicates
from densityscan.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, key string"
VOCABULARY = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("a", "en", "ou", "ing", "ti")]


def prose(rng, n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def components(prints, bits):
    """Smallest row index reachable over links of at most ``bits`` differing bits."""
    prints = np.array(prints, np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label, len(prints)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def test_fingerprint_by_definition():
    for text in [None, "", " \n", "One", "One two", "a b c d É", "x y z " * 40, prose(random.Random(0), 500)]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text, 3) % (1 << 64) == want


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", prose(rng, 3000)]
    for _ in range(25):
        base = prose(rng, 300).split()
        for _ in range(4):
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    df = spark.createDataFrame([(k, t, "", "", "") for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    want = components([fingerprint(t, 3) % (1 << 64) for t in texts], 3)
    assert [got[k].component_id for k in range(len(texts))] == list(want)
    assert len(set(want)) < len(texts)
    assert near_duplicates(df.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    """Null and repeated ids: different texts all stay, and of near copies the one with the smallest id."""
    rng = random.Random(12)
    a, b, c, d, e, f = (prose(rng, 300) for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (3, c), (5, c), (5, d), (5, e), (None, e), (7, f), (7, f), (8, None), (None, "")]
    df = spark.createDataFrame([(k, t, "en", "a", "clash") for k, t in rows], DOCS)
    got = drop_near_duplicates(spark, df, "")
    assert got.columns == df.columns
    want = [(None, a), (None, b), (3, c), (5, d), (5, e), (7, f), (8, None)]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(want)
    assert drop_near_duplicates(spark, df.limit(0), "").count() == 0


@pytest.mark.parametrize("bits", [2, 3, 4])
def test_trees_lose_no_link(spark, monkeypatch, bits):
    """Many small shards and leaves, clusters of near values, and a crowd around one value."""
    monkeypatch.setattr(simhash, "SHARD_SIZE", 128)
    monkeypatch.setattr(simhash, "LEAF_PAIRS", 256)
    rng = random.Random(6)
    values = [0, (1 << 64) - 1]
    for size in [1] * 1500 + [5] * 150 + [400]:
        centre = rng.getrandbits(64)
        values += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(size)]
    values = sorted(set(values))
    signed = [int(v) for v in np.array(values, np.uint64).view(np.int64)]
    links = hamming_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
    roots = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    got, want = defaultdict(set), defaultdict(set)
    for value, label in zip(signed, components(values, bits)):
        got[roots.get(value, value)].add(value)
        want[label].add(value)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(7)
    items = [prose(rng, n) for n in (5, 6, 9, 14, 30, 61, 120, 4, 0)] + ["Zu", "zu-za zo", "zu"]
    docs = [None, "", "too short", prose(rng, 40000), "zu", "zu za, ZO", "za zo zu za", "zuza zo", items[7], f"a {items[7]} b", items[7][:-1]]
    for k in range(120):
        item = items[k % 8].split()
        cut = item[rng.randint(0, len(item) // 3) :]
        body = f"{prose(rng, 100)}. {', '.join(cut).upper()}! {prose(rng, rng.randint(0, 2000))}"
        docs.append(body)

    def shingles(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1)}

    # an item of fewer than five words is one shingle as a whole
    sets = [{s for s in shingles(t) if len(s) == min(5, len(re.findall(r"\w+", t)))} for t in items]
    want = set()
    for k, t in enumerate(docs):
        own = shingles(t)
        want |= {(k, i, len(s & own)) for i, s in enumerate(sets) if s and len(s & own) >= 0.8 * len(s)}
    left = spark.createDataFrame([(k, t, "", "", "") for k, t in enumerate(docs)], DOCS)
    right = spark.createDataFrame([*enumerate(items), (0, items[0]), (None, items[1])], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_shared) for r in contained_items(left, right).collect()} == want
    assert contained_items(left, right.limit(0)).count() == contained_items(left.limit(0), right).count() == 0


def test_language_of_held_out_documents(spark):
    rng = random.Random(8)
    sounds = {"aa": "bdgaou", "bb": "ptkeis", "cc": "éèçmln"}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang] + "rst", k=rng.randint(2, 7))) for _ in range(rng.randint(15, 300)))

    rows = [(k, text(lang), lang, "", "") for k, lang in enumerate(list(sounds) * 60)]
    df = spark.createDataFrame(rows + [(None, "abc abc", None, "", "")], DOCS)
    profiles = learn_profiles(df.where("doc_id % 4 != 1 or doc_id is null"))
    assert list(profiles) == ["aa", "bb", "cc"]
    odd = [(-1, None), (-2, ""), (-3, "12 !? \n"), (-4, "x"), (-5, "bdg " * 50000)]
    tests = spark.createDataFrame([(r[0], r[1]) for r in rows if r[0] % 4 == 1] + odd, "doc_id long, text string")
    got = {r.doc_id: r.p for r in tests.select("doc_id", predict_language(profiles, F.col("text")).alias("p")).collect()}
    assert sum(got[k].lang == lang for k, _, lang, *_ in rows if k % 4 == 1) >= 43
    assert [got[k].lang for k in (-1, -2, -3)] == ["und"] * 3 and got[-5].lang == "aa"
    assert all(0 <= p.score <= 1 for p in got.values())
    none = tests.select(predict_language(learn_profiles(df.limit(0)), F.col("text")).alias("p"))
    assert {r.p.lang for r in none.collect()} == {"und"}


def shares(sizes, weights=(5.0, 2.0, 1.0), most=3):
    """Targets by repeated resharing of what exceeds a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else unit * weight[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr("densityscan.llm.mixing.GROUP_DOCS", 600)
    monkeypatch.setattr("densityscan.llm.mixing.FAN_IN", 2)
    rng = random.Random(9)
    sources = ["a"] * 3000 + ["b"] * 40 + ["c"] * 500 + ["d"] * 500 + [None] * 300 + ["é"] * 2
    rows = [(k, prose(rng, int(rng.paretovariate(1.2))), "", s, "") for k, s in enumerate(sources)]
    rows += [(None, None, "", "a", ""), (None, "", "", "only blank", ""), (1, rows[1][1], "", "a", "")]
    df = spark.createDataFrame(rows, DOCS)
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    by_source = {(k, t): s for k, t, _, s, _ in rows}
    for r in mix_sources(df).join(df, F.col("id") == F.col("doc_id")).dropDuplicates(["id"]).collect():
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    for (_, text), source in by_source.items():
        sizes[source] += len((text or "").split())
    sizes["a"] += len(rows[1][1].split())
    want = shares(sizes)
    for source, value in target.items():
        assert abs(value - want[source]) < 1e-6 * (1 + value)
        assert abs(taken[source] - value) < 0.02 * value + 60
    assert max(r.copies for r in got) <= 3
    again = mix_sources(df.repartition(3)).collect()
    key = lambda r: (r.id is None, r.id or 0, r.spot, r.copies)
    assert sorted(got, key=key) == sorted(again, key=key)
    assert mix_sources(df.limit(0)).count() == 0
    assert source_targets(spark.createDataFrame([("z", 0)], "source string, size long")).first().target == 0


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        total = sum(int(d) if k % 2 == 0 else (2 * int(d) - 9 * (int(d) > 4)) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_pattern_spans_equal_plain_patterns():
    """Random strings of the characters that the patterns care about; none is a real address or number."""
    rng = random.Random(10)
    for _ in range(4000):
        text = "".join(rng.choices("a1234.50@ +-()é\n", k=rng.randint(0, 60))) + rng.choice(["", "4111 1111-1111 1111", "+1 (234) 555-0100"])
        want = sorted(
            (m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(kind, m[0])
        )
        assert pattern_spans(text) == want


def test_tagger_learns_the_spans(spark):
    """Trained on made-up addresses and numbers, the model finds most of the spans of unseen texts by itself."""
    rng = random.Random(11)

    def secret():
        n = lambda k: "".join(rng.choices("0123456789", k=k))
        return rng.choice([f"{rng.choice(VOCABULARY)}.{n(2)}@mail.example.com", f"+1 ({n(3)}) 555-{n(4)}", f"10.{n(2)}.1{n(2)}.{n(1)}"])

    rows = [(k, f"{prose(rng, 30)} {secret()} {prose(rng, 30)} {n_} {prose(rng, 5)}", "", "", "") for k, n_ in enumerate(range(900, 1700))]
    tagger = train_tagger(spark.createDataFrame(rows, DOCS))
    from densityscan.llm.pii import reconciled, windows_of

    found = total = 0
    for _ in range(200):
        text = f"{prose(rng, 20)} {secret()} {prose(rng, 20)}"
        starts, classes = windows_of(text)
        spans = set(reconciled(len(text), starts, *tagger.decode(classes)))
        want = set(pattern_spans(text))
        found, total = found + len(spans & want), total + len(want)
    assert found > 0.85 * total

    odd = [None, "", "no digit", "mail a@b.example now", "7" * 30000, "ü" * 200 + " +1 (234) 555-0100"]
    df = spark.createDataFrame([(k, t, "", "", "") for k, t in enumerate(odd)], DOCS)
    got = {r.doc_id: r.p for r in df.select("doc_id", personal_data(tagger, F.col("text")).alias("p")).collect()}
    for k, text in enumerate(odd):
        base = ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in pattern_spans(text or ""))
        assert got[k].base == base and set(filter(None, base.split(","))) <= set(got[k].spans.split(","))


def test_marks_are_no_letters(spark):
    """Made-up text of combining marks and digits only has no language."""
    profiles = {"en": ranked(" some words ").tolist()}
    df = spark.createDataFrame([("\u0301 12 \u0302",), ("e\u0301",)], "text string")
    assert [r.p.lang for r in df.select(predict_language(profiles, F.col("text")).alias("p")).collect()] == ["und", "en"]
