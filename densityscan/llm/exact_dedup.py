"""Exact copies, found by comparing recipes of chunks instead of whole texts.

A text is cut where its own content says so, so that equal passages give equal
chunks wherever they stand. Every chunk gets a short identifier, which is
*verified*: the distinct chunks are compared byte by byte, and if two of them
share an identifier, all identifiers are drawn again. A text is then the
ordered list of its chunk identifiers, its recipe, and two texts are equal if
and only if their recipes are. A text moves once, as chunks, and what several
tasks join, group and sort afterwards is about 1% of its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.llm.text import stored

#: Runs of white space other than a single space.
_WIDE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: A chunk ends between two sentences of which the second starts with one of half the letters,
#: once it has 512 characters, and after 8,192 characters at the latest.
CHUNK = r"(?s).{512,8191}?[.!?] (?=[A-M])|.{1,8192}"

#: Times that identifiers are drawn before giving up.
DRAWS = 8


def one_spaced(text: Column) -> Column:
    """A text with every run of white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WIDE_SPACE, " ")


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, draw: int) -> Column:
    """A 128-bit identifier of a chunk, another one for each ``draw``."""
    return F.struct(F.xxhash64(F.lit(2 * draw), chunk).alias("a"), F.xxhash64(F.lit(2 * draw + 1), chunk).alias("b"))


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    identify: Callable[[Column, int], Column] = chunk_id,
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Texts are equal when they are identical after each run of white space has
    become one space; null counts as the empty text. Of equal texts, the row
    with the smallest id stays; null ids come last. Of rows that also share the
    id, exactly one stays. Other columns are ignored, and an empty table gives
    an empty result. ``identify`` maps a chunk and the number of the draw to its
    identifier.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), one_spaced(F.col(text)).alias("text"))
    pieces = plain.select(F.explode(chunks(F.col("text"))).alias("chunk")).groupBy("chunk").agg(F.count("*").alias("n"))
    for draw in range(DRAWS):
        # the distinct chunks never leave their tasks again: only identifiers are compared between tasks
        shared = pieces.groupBy(identify(F.col("chunk"), draw).alias("id")).agg(F.count("*").alias("texts"))
        if shared.where("texts > 1").isEmpty():
            break
    else:
        raise RuntimeError(f"different chunks shared an identifier in {DRAWS} draws")
    recipes = stored(
        plain.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.transform(chunks(F.col("text")), lambda c: identify(c, draw)).alias("recipe"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
