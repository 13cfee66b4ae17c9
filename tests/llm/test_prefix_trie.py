"""The trie of conversation prefixes against a dictionary of prefixes, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from densityscan.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, n int"


def tries(convs):
    """``(conv_id, depth): (parent, n_convs, n_children, n_leaves, saved, ends)`` from lists of turns."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(prefix))
        out[min(ids), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None,
            len(ids),
            len(children),
            len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def nodes(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block_paths", [3, 20_000])
def test_prefixes_equal_brute_force(spark, block_paths):
    """Crowds of equal conversations, one long one, nulls and turnless ones; with prefixes across blocks."""
    rng = random.Random(block_paths)
    said = [("user", "hello there"), ("user", ""), ("assistant", "one two three"), ("assistant", "hello there"), ("", "x")]
    convs = {c: [rng.choice(said) for _ in range(rng.randint(1, 6))] for c in range(60)}
    convs |= {c + 70_000: convs[3] for c in range(40)} | {c + 200_000: convs[3][:1] for c in range(3)}
    convs[-5] = [said[2]] * 90
    rows = [
        (c, None if k == 0 else k, role or None, text or None, "clash", 1)
        for c, turns in convs.items() for k, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    silent = {900: [], 901: []}
    df = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "", 0)], TURNS)
    trie = prefix_trie(df, spark.createDataFrame([(c,) for c in silent], "conv_id long"), block_paths=block_paths)
    assert nodes(trie) == tries(convs | silent)


def test_few_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    ids = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert prefix_trie(empty).count() == 0
    assert nodes(prefix_trie(empty, ids)) == tries({4: [], 2: []})
    one = spark.createDataFrame([(1, 0, "user", "a b", "", 0)], TURNS)
    assert nodes(prefix_trie(one)) == tries({1: [("user", "a b")]})
