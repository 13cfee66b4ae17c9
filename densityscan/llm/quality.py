"""Quality rules: fixed basic checks, and thresholds learned per language and source.

A document is described by a few counts. What is normal for a count differs
between languages and sources, so the limits are not constants: each
``(language, source)`` group gets a quantile sketch of every share, and a
document fails when one of its shares lies far above its own group's quartiles.
The sketches are mergeable, so they are built by partial aggregation and a hot
source costs no more than any other.

The quartiles of a few documents say little: of three, the largest is the third
quartile, and would always be within its own limit. A small group is therefore
filled up with values of its language, and a rare language with values of all
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.llm.text import SPACE_RUN, WORD, let, stored, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"

#: Shares with an adaptive upper limit, and how far above the third quartile a
#: share may always lie, so that a group of near-equal documents has some room.
SHARES = {"symbol_share": 0.03, "mark_share": 0.08, "dup_line_share": 0.25}

#: Sketch size: groups up to about this many documents are sketched exactly.
SKETCH_SIZE = 4096
FENCE = 3.0

#: Values that quartiles are taken of. A group with fewer documents is filled up to as many.
ENOUGH = 100
#: Shares of ordinary prose, which fill up a table that has fewer documents in all.
PROSE = {"symbol_share": 0.0, "mark_share": 0.03, "dup_line_share": 0.0}


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word runs that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        def positions(runs: Column) -> Column:
            twice = F.filter(
                runs,
                lambda r, i: F.coalesce(r.h == F.get(runs, i - 1).h, F.lit(False))
                | F.coalesce(r.h == F.get(runs, i + 1).h, F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda r: r.i))

        return F.aggregate(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), positions),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a.n + i + window - F.greatest(a.end, i)).alias("n"), (i + window).alias("end")
            ),
            lambda a: a.n,
        )

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))
        return F.when(
            F.size(w) >= window,
            let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)),
        ).otherwise(0)

    return let(tokens, count).cast("long")


def _length_without(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, "")).cast("long")


def with_signals(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc`` (the input row, or its columns ``carry``, as a struct) and the counts of its text.

    Packing the row keeps input columns apart from the counts, whatever their
    names. A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        F.struct(*(carry or ["*"])).alias("doc"),
        let(
            words(F.col(text)),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
        ).alias("w"),
        _length_without(body, SPACE_RUN).alias("word_chars"),
        _length_without(body, f"[^{SYMBOLS}]+").alias("n_symbols"),
        _length_without(body, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+").alias("n_marks"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")
            ),
        ).alias("l"),
    ).select(
        "doc",
        "w.n_words",
        "word_chars",
        "n_symbols",
        F.col("l.dup").alias("n_dup_lines"),
        "w.n_repeat_words",
        ((F.col("w.n_words") < MIN_WORDS) | (100 * F.col("w.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("w.n_words"))).alias(
            "base_failed"
        ),
        *[
            F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(of).cast("double")), F.lit(0.0)).alias(share)
            for share, n, of in (
                ("symbol_share", "n_symbols", "word_chars"),
                ("mark_share", "n_marks", "word_chars"),
                ("dup_line_share", "l.dup", "l.n"),
            )
        ],
    )


def _filled(own: Column, n: Column, wider: Column) -> Column:
    """``ENOUGH`` sorted values: those of the group's ``n`` documents, and for missing ones values of the wider group.

    ``own`` and ``wider`` hold a group's values at ``ENOUGH`` equal steps of rank.
    """

    def spread(values: Column, count: Column) -> Column:
        return F.filter(values, lambda _, i: F.ceil((i + 1) * count / ENOUGH) < F.ceil((i + 2) * count / ENOUGH))

    known = F.least(n, F.lit(ENOUGH))
    return F.sort_array(F.concat(spread(own, known), spread(wider, ENOUGH - known)))


def group_limits(signals: DataFrame, groups: list[Column]) -> DataFrame:
    """Upper limit of every share for each group: third quartile plus a multiple of the quartile distance.

    Each of ``groups`` divides the groups of those before it, which fill it up where it is small.
    """
    keys = [f"g{i}" for i in range(len(groups))]
    sketches = stored(
        signals.where(~F.col("base_failed"))
        .groupBy(*[g.alias(k) for g, k in zip(groups, keys)])
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(s, F.lit(SKETCH_SIZE)).alias(s) for s in SHARES]),
        "quality-sketches",
    )
    ranks = F.lit([(i + 1) / ENOUGH for i in range(ENOUGH)])

    def level(depth: int) -> DataFrame:
        """Filled values of every group by the first ``depth`` keys."""
        merged = sketches
        if depth < len(keys):
            merged = sketches.groupBy(*keys[:depth]).agg(
                F.sum("n").alias("n"), *[F.kll_merge_agg_double(s, F.lit(SKETCH_SIZE)).alias(s) for s in SHARES]
            ).where(F.col("n") > 0)  # a table without documents has no quartiles
        own = merged.select(*keys[:depth], "n", *[F.kll_sketch_get_quantile_double(s, ranks).alias(s) for s in SHARES])
        if not depth:
            wider = {s: F.array_repeat(F.lit(PROSE[s]), ENOUGH) for s in SHARES}
        else:
            above = level(depth - 1)
            above = above.select(*[F.col(c).alias(f"wider_{c}") for c in above.columns])
            if depth == 1:
                own = own.crossJoin(F.broadcast(above))  # a single row
            else:
                same = [F.col(k).eqNullSafe(F.col(f"wider_{k}")) for k in keys[: depth - 1]]
                own = own.join(above, same)
            wider = {s: F.col(f"wider_{s}") for s in SHARES}
        return own.select(*keys[:depth], *[_filled(F.col(s), F.col("n"), wider[s]).alias(s) for s in SHARES])

    def limit(share: str, room: float) -> Column:
        low, high = (F.col(share)[ENOUGH * part // 4 - 1] for part in (1, 3))
        return high + FENCE * (high - low) + room

    return level(len(keys)).select(*keys, *[limit(s, room).alias(f"max_{s}") for s, room in SHARES.items()])


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every input row as struct ``doc``, its counts, ``base_failed`` and ``kept``.

    A document with fewer than ten words, or over a fifth of its words in
    repeated five-word runs, fails the basic checks. The others set their
    group's limits and are kept if all their shares are within them; in a group
    of fewer than a hundred, so do its language and then all documents. Rows with
    a null language or source form groups of their own. Repeated rows are
    judged each for itself, and an empty table gives an empty result.

    ``carry`` names the columns that ``doc`` holds, all by default; it must
    include ``lang`` and ``source``. Counts are computed once and stored.
    """
    signals = stored(with_signals(docs, text, carry), "quality-signals")
    groups = [F.col("doc")[lang], F.col("doc")[source]]
    limits = stored(group_limits(signals, groups), "quality-limits")
    within = F.lit(True)
    for share in SHARES:
        within = within & (F.col(share) <= F.col(f"max_{share}"))
    same = groups[0].eqNullSafe(F.col("g0")) & groups[1].eqNullSafe(F.col("g1"))
    return signals.join(limits, same, "left").select(
        *signals.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")
    )
