"""Conversation repair against every possible list of edits, on made-up turns."""

import hashlib
import itertools
import random
import re

from densityscan.llm.chat_repair import best_edits, repair_conversations

INSERTS = ["".join(t) for n in range(3) for t in itertools.product("ua", repeat=n)]


def ways(turn):
    """``cost, edit, role initial left`` of each edit of one turn."""
    yield 2, "D", ""
    if turn != "-":
        extra = 5 * turn.isupper()
        yield extra, "K", turn.lower()
        yield extra + 1, "R", "u"
        yield extra + 1, "R", "a"


def all_edits(turns):
    """The least cost and the first edits with it, from all edits with up to two insertions at a place."""
    best = (10**9, "")
    for added in itertools.product(INSERTS, repeat=len(turns) + 1):
        price = 5 * sum(map(len, added))
        if price > best[0]:
            continue
        for way in itertools.product(*map(ways, turns)):
            roles = "".join(a + w[2] for a, w in zip(added, way)) + added[-1]
            if re.fullmatch("(s?(ua)+)?", roles):
                marks = "".join("I" * len(a) + w[1] for a, w in zip(added, way)) + "I" * len(added[-1])
                best = min(best, (price + sum(w[0] for w in way), marks))
    return best


def test_edits_equal_all_possible_edits():
    for n in (1, 2):
        for turns in itertools.product("suaxSUAX-", repeat=n):
            assert best_edits("".join(turns))[:2] == all_edits(turns), turns
    rng = random.Random(1)
    for _ in range(40):
        turns = rng.choices("suaxSUA-", k=3)
        assert best_edits("".join(turns))[:2] == all_edits(turns), turns


def full_table(turns):
    """Least cost and first edits by an ordinary table of turns and states, for long conversations."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    table = {"": (0, "")}

    def insert(table):
        for _ in range(2):
            for state, (cost, marks) in list(table.items()):
                for role in set(follow[state]) - {"s"}:
                    table[role] = min(table.get(role, (10**9, "")), (cost + 5, marks + "I"))
        return table

    for turn in turns:
        after = {}
        for state, (cost, marks) in insert(table).items():
            for price, mark, role in ways(turn):
                if role == "" or role in follow[state]:
                    to = role or state
                    after[to] = min(after.get(to, (10**9, "")), (cost + price, marks + mark))
        table = after
    return min(v for s, v in insert(table).items() if s in ("", "a"))


def test_long_conversations():
    rng = random.Random(2)
    for n in (10, 33, 200):
        for _ in range(30):
            turns = "".join(rng.choices("suaUA-x", weights=[1, 6, 6, 1, 1, 1, 1], k=n))
            assert best_edits(turns)[:2] == full_table(turns)


def test_tables(spark):
    """Counts and texts of made-up conversations with every fault, nulls and repeated rows."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 1, "user", "Hello"), (1, 4, "assistant", "Yes. \n"),
        (2, None, None, None), (2, None, "user", "\t "),
        (3, 5, "user", "Why?"), (3, 6, "user", "Well?"), (3, None, "system", "Hm!"),
        (None, 1, "user", "Nobody."),
    ]
    df = spark.createDataFrame([(*r, "clash", 3) for r in rows], "conv_id long, turn long, role string, text string, fault string, pos int")
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        1: (2, 0, 1, 1, 1, 5, "RDDK", sha("user:Be kind.\nassistant:Yes. \n")),
        2: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        3: (0, 0, 0, 0, 1, 1, "KKR", sha("system:Hm!\nuser:Why?\nassistant:Well?")),
    }
    assert repair_conversations(df.limit(0)).count() == 0
