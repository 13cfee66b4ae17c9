"""Chat conversations as training strings with a loss mask.

A conversation becomes one string of blocks. A block holds the adjacent turns
of one role::

    <|im_start|>assistant
    first text<|im_sep|>second text<|im_end|>

Control strings inside a role or text get a backslash after their first
character, so only the template's own marks start and end anything, and
:func:`read_turns` restores every turn exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that chat templates in common use give a meaning to.
CONTROL = (START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """One more backslash after the first character of each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_RESTS})", "$1$2$3")


def _escape_role(role: Column) -> Column:
    """A role ends at the line end, so its own line feeds are written as ``%0A``."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces ``(text, loss)``; ``loss`` is
    true on the texts of role ``learn`` and nowhere else. Turns are sorted by
    ``order``, then role, then text, so ties and repeated rows have one order;
    every row is a turn. A null order comes first; null roles and texts are
    empty; rows without a conversation id form one conversation. Other columns
    are ignored, and an empty table gives an empty result.
    """
    empty = F.lit("")
    collected = turns.groupBy(F.col(conversation)).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(order).alias("at"),
                    F.coalesce(F.col(role), empty).alias("role"),
                    F.coalesce(F.col(text), empty).alias("text"),
                )
            )
        ).alias("turns")
    )
    roles = F.transform("turns", lambda t: t.role)
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(roles, 1, F.size(roles) - 1))

    def pieces(turn: Column, previous: Column) -> Column:
        head = F.concat(F.lit(START), _escape_role(turn.role), F.lit("\n"))
        mark = (
            F.when(previous.isNull(), head)
            .when(previous == turn.role, F.lit(SEP))
            .otherwise(F.concat(F.lit(END + "\n"), head))
        )
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn.text).alias("text"), (turn.role == learn).alias("loss")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.zip_with("turns", before, pieces)), last)
    return collected.select(F.col(conversation), segments.alias("segments")).select(
        F.col(conversation),
        F.array_join(F.transform("segments", lambda s: s.text), "").alias("formatted"),
        "segments",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``(role, text)``."""
    body = F.substring(formatted, F.lit(1), F.length(formatted) - len(END))
    blocks = F.split(body, re.escape(END) + "\n")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = _unescape_role(F.substring(head, F.lit(len(START) + 1), F.length(head)))
        texts = F.split(F.substring(block, F.length(head) + 2, F.length(block)), re.escape(SEP))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """Everything under the loss mask, unescaped, in order."""
    learned = F.filter(segments, lambda s: s.loss)
    return F.array_join(F.transform(learned, lambda s: unescape(s.text)), "")
