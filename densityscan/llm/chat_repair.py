"""The cheapest edits that give a conversation a proper order of turns.

A proper conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant. The best edits are
found by Hirschberg's divide and conquer. What may follow depends only on the
kind of the last turn kept, which is one of four states. Costs from the start
to the middle turn, and from there to the end, are two vectors of four numbers;
the state in which they meet most cheaply is where the best edits cross the
middle. Both halves are then solved alone, so that no table of all turns and
states is ever held.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from densityscan.llm.text import SPACES, ordered_sha256, stored
from densityscan.runtime import persist

#: After nothing, after the system turn, after a user turn, after an assistant turn.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)

#: The turns that may follow each state, by the initial of their role.
FOLLOWING = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What a conversation that ends in a state still needs: cost, edits, turns.
ENDINGS = ((0, "", ""), (2 * INSERT, "II", "ua"), (INSERT, "I", "a"), (0, "", ""))

#: A turn that must go. Other turns are the initial of their role (``x``: any other role), upper case if cut off.
REFUSED = "-"


def _openings(state: int) -> list[tuple[int, str]]:
    """States that up to two inserted turns lead to, with those turns."""
    found = [(state, "")]
    for at, turns in found:
        found += [(FOLLOWING[at][r], turns + r) for r in "ua" if r in FOLLOWING[at] and len(turns) < 2]
    return found


@lru_cache(None)
def edits(turn: str) -> dict[tuple[int, int], tuple[int, str, str]]:
    """``(state before, state after): (cost, edits, turns)`` of the best way past one turn.

    Edits are K(eep), R(elabel), D(elete) and I(nsert). In ``turns``, ``=`` is
    the turn itself, ``U`` and ``A`` the turn as user's or assistant's, and
    ``u`` and ``a`` an inserted one.
    """
    ways = []
    for before in STATES:
        for state, added in _openings(before):
            cost, marks = INSERT * len(added), "I" * len(added)
            ways.append((before, state, cost + DELETE, marks + "D", added))
            if turn == REFUSED:
                continue
            cost += CUT_OFF * turn.isupper()
            for role, after in FOLLOWING[state].items():
                if role == turn.lower():
                    ways.append((before, after, cost, marks + "K", added + "="))
                if role != "s":
                    ways.append((before, after, cost + RELABEL, marks + "R", added + role.upper()))
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for before, after, *way in ways:
        best[before, after] = min(best.get((before, after), (inf, "", "")), tuple(way))
    return best


@lru_cache(None)
def _ahead(turn: str, costs: tuple, ranks: tuple) -> tuple[tuple, tuple]:
    """Costs from the start to each state after ``turn``, from those before it.

    ``ranks`` sorts the edits that lead to each state. No edits of the same
    turns are the beginning of others, since every turn ends with a letter of
    its own, so later edits never change that order.
    """
    best = {}
    for (before, after), (cost, marks, _) in edits(turn).items():
        best[after] = min(best.get(after, (inf, 0, "")), (costs[before] + cost, ranks[before], marks))
    reached = [best.get(s, (inf, 4, "")) for s in STATES]
    order = sorted(way[1:] for way in reached)
    least = min(way[0] for way in reached)
    return tuple(way[0] - least for way in reached), tuple(order.index(way[1:]) for way in reached)


@lru_cache(None)
def _behind(turn: str, costs: tuple) -> tuple:
    """Costs from each state before ``turn`` to the end, from those after it."""
    found = [min(c + costs[after] for (before, after), (c, *_) in edits(turn).items() if before == s) for s in STATES]
    return tuple(c - min(found) for c in found)


def _only(state: int) -> tuple:
    return tuple(0 if s == state else inf for s in STATES)


@lru_cache(None)
def _step(turn: str, before: int, costs: tuple) -> int:
    ways = {after: way for (b, after), way in edits(turn).items() if b == before}
    return min(ways, key=lambda after: (ways[after][0] + costs[after], ways[after][1]))


def crossings(turns: str, before: int, costs: tuple) -> list[int]:
    """The state after each turn on the best way from state ``before`` to an end with ``costs`` by state.

    Of equally cheap ways it is the one whose edits sort first.
    """
    if len(turns) == 1:
        return [_step(turns, before, costs)]
    middle = len(turns) // 2
    ahead, ranks, behind = _only(before), (0, 1, 2, 3), costs
    for turn in turns[:middle]:
        ahead, ranks = _ahead(turn, ahead, ranks)
    for turn in reversed(turns[middle:]):
        behind = _behind(turn, behind)
    meet = min(STATES, key=lambda s: (ahead[s] + behind[s], ranks[s]))
    return crossings(turns[:middle], before, _only(meet)) + crossings(turns[middle:], meet, costs)


def best_edits(turns: str) -> tuple[int, str, list[str]]:
    """Cost and edits of a conversation of at least one turn, and the turns that come of each (see :func:`edits`)."""
    after = crossings(turns, START, tuple(cost for cost, *_ in ENDINGS))
    ways = [edits(turn)[step] for turn, step in zip(turns, zip([START, *after], after))]
    cost, marks, added = ENDINGS[after[-1]]
    results = [turns for *_, turns in ways]
    results[-1] += added
    return cost + sum(c for c, *_ in ways), "".join(m for _, m, _ in ways) + marks, results


def _repairs(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_edits(t) for t in turns], columns=["cost", "audit", "results"])


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults, cheapest edits and repaired form of every conversation.

    A turn's fault is the first that applies: *blank*, without any character
    but white space; *duplicate*, with role and text of an earlier turn;
    *truncated*, not ending with ``.``, ``!`` or ``?``. Blank and duplicate
    turns must be deleted; a truncated one costs extra if it stays. Returned
    are the conversation's id, ``gaps`` (numbers missing from ``order``), the
    number of turns by fault, ``illegal`` (neighbours out of turn), ``cost``,
    ``audit`` (the edits' initials in order) and ``repaired_sha256``, the hash of
    the repaired turns as lines ``role:text``.

    Turns are sorted by ``order``, null first, then by role and text; repeated rows are
    duplicates. Null roles and texts are empty. Rows without conversation id
    belong to no conversation. Other columns are ignored, and an empty table
    gives an empty result. The texts of a conversation are never held together;
    only one letter a turn is.
    """
    plain = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"),
        F.col(order).alias("at"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))],
    )
    in_order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("at"), "role", "text")
    alike = Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("at"))
    initial = F.substring("role", 1, 1)
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    rows = persist(
        plain.withColumn("seen", F.row_number().over(alike))
        .withColumn("pos", F.row_number().over(in_order))
        .withColumn("pair", F.concat(F.lag(initial).over(in_order), initial))
        .withColumn("fault", fault)
        .drop("seen")
    )
    letter = F.when(F.col("fault").isin("blank", "duplicate"), REFUSED).when(F.col("fault").isNull(), kind).otherwise(F.upper(kind))
    repairs = F.pandas_udf(_repairs, "cost long, audit string, results array<string>")
    numbers = F.max("at") - F.min("at") + 1 - F.count_distinct("at")
    found = stored(
        rows.groupBy("conv")
        .agg(
            F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.sort_array(F.collect_list(F.struct("pos", letter.alias("letter")))).alias("letters"),
        )
        .withColumn("r", repairs(F.array_join(F.transform("letters", lambda t: t.letter), "")))
        .select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "r.*"),
        "conversation-edits",
    )
    results = found.select("conv", F.posexplode("results").alias("pos", "result")).where("result != ''")
    said = rows.join(results.withColumn("pos", F.col("pos") + 1), ["conv", "pos"]).select(
        "conv",
        "pos",
        F.array_join(
            F.transform(
                F.split("result", ""),
                lambda r: F.when(r == "=", F.concat("role", F.lit(":"), "text")).otherwise(
                    F.concat(
                        F.when(F.lower(r) == "u", "user:").otherwise("assistant:"),
                        F.when(r == F.upper(r), F.col("text")).otherwise(""),
                    )
                ),
            ),
            "\n",
        ).alias("lines"),
    )
    hashes = stored(ordered_sha256(said, "conv", ["pos"], "lines", "\n"), "repaired-conversations")
    rows.unpersist()
    return found.join(hashes, "conv", "left").select(
        F.col("conv").alias(conversation),
        *("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
