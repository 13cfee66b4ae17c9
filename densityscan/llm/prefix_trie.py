"""The trie of conversation prefixes: which conversations begin alike, and for how long.

Equal conversations become one *path*, the sequence of its turns' digests. The
paths are sorted, so that those that share a prefix stand side by side, and the
lengths of common prefixes of neighbours (LCPs) tell where each prefix begins
and ends: a sparse table over the LCPs answers the minimum of any range, and
every candidate prefix binary-searches the left and the right end of its
members on its own, without a stack and without looking at other prefixes.

The sorted paths are cut into blocks of a bounded number of rows. A prefix whose
members lie in several blocks gets a part from each of them, and the parts are
summed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from densityscan.llm.text import ordered_sha256, stored, word_count

#: Paths per block, about.
BLOCK_PATHS = 20_000

#: Conversation ids in one piece of a member list. A piece covers a range of ids, so it cannot hold more.
PIECE_IDS = 65_536

NO_MEMBERS = hashlib.sha256(b"").hexdigest()

#: One turn of a path: 128 bits that stand for its role and text, and its number of words.
TURN = np.dtype([("a", ">u8"), ("b", ">u8"), ("words", ">u4")])

_PARTS = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class RangeMinimum:
    """Minimum of any range of ``values``, from the minima of all ranges of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values] if len(values) else []
        while 2 ** len(self.rows) <= len(values):
            below, half = self.rows[-1], 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(below[:-half], below[half:]))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum over ``first..last``, both ends included, for arrays of ranges."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            at = level == k
            out[at] = np.minimum(row[first[at]], row[last[at] - 2**k + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, in direction ``step``, are ``least`` or more.

        A binary search by halving steps: the run is extended by a range of
        2**k values whenever the minimum of that range allows it.
        """
        length = np.zeros(len(start), np.int64)
        for k in range(len(self.rows) - 1, -1, -1):
            row = self.rows[k]
            edge = start + length if step > 0 else start - length - 2**k + 1
            inside = (edge >= 0) & (edge < len(row))
            longer = inside & (row[np.where(inside, edge, 0)] >= least)
            length += np.where(longer, 2**k, 0)
        return length


def common_prefixes(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each path shares with the one before it; the first has -1."""
    shared = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(shared)), shared)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(shared) - shared, shared)
    one, other = turns[starts[row] + depth], turns[starts[row + 1] + depth]
    out = shared.copy()
    differ = (one["a"] != other["a"]) | (one["b"] != other["b"])
    np.minimum.at(out, row[differ], depth[differ])
    return np.concatenate([[-1], out])


def prefix_parts(block: pd.DataFrame) -> pd.DataFrame:
    """The part that one block of sorted paths has in every prefix of its paths.

    A row with ``n`` = 0 is a copy of the path next to the block and only tells
    how far the prefixes at the edge go on. Such a prefix gets a ``key``, under
    which its parts meet; all others are complete.
    """
    block = block.sort_values(["path", "n"], ignore_index=True)
    paths, n = block["path"].tolist(), block["n"].to_numpy(np.int64)
    lengths = np.array([len(p) // TURN.itemsize for p in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(paths), TURN)
    lcp = np.concatenate([common_prefixes(turns, starts, lengths), [-1]])  # lcp[i]: rows i - 1 and i
    first, last = int(n[0] == 0), len(n) - 1 - int(n[-1] == 0)
    before, after = lcp[first], lcp[last + 1]

    # candidates: from each row, the prefix that it shares with the row before and all longer ones
    real = np.arange(first, last + 1)
    top = np.maximum(lcp[real], 0)
    if before > 0:
        top[0] = 0  # prefixes that come from the block before count here too
    width = lengths[real] - top + 1
    row = np.repeat(real, width)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(width) - width - top, width)
    inner = RangeMinimum(lcp[first + 1 : last + 1])
    left = row - inner.reach(row - first - 1, depth, -1)
    right = row + inner.reach(row - first, depth, 1)

    # A prefix is the candidate of its first member. At another row it only shows where the parent of the
    # row's next candidate begins.
    own = np.flatnonzero(left == row)
    begin_of_parent = left[own - 1]
    row, depth, left, right = row[own], depth[own], left[own], right[own]
    size = int(lengths.max()) + 1
    has_parent = depth > 0
    parent = np.where(has_parent, np.searchsorted(row * size + depth, begin_of_parent * size + depth - 1), 0)

    # words of the first d turns of row i are so_far[starts[i] + d] - so_far[starts[i]]
    so_far = np.concatenate([[0], np.cumsum(turns["words"].astype(np.int64))])
    words = so_far[starts + lengths] - so_far[starts]
    fresh = words - (so_far[starts + np.maximum(lcp[:-1], 0)] - so_far[starts])
    members, spoken, distinct, leaves = (
        np.concatenate([[0], np.cumsum(values)]) for values in (n, n * words, fresh, lcp[1:] < lengths)
    )
    above = so_far[starts[row] + np.maximum(depth - 1, 0)] - so_far[starts[row]]
    n_convs = members[right + 1] - members[left]
    begins = (left > first) | (depth > before)  # in this block, not in one before it
    once = np.where(
        begins, distinct[right + 1] - distinct[left + 1] + words[left] - above, distinct[right + 1] - distinct[left]
    )
    conv = block["conv_id"].to_numpy(np.int64)
    smallest = RangeMinimum(conv)(left, right)
    n_children = np.bincount(parent[begins & has_parent], minlength=len(row))
    ends = block["ends_sha256"].to_numpy(object)[row]
    open_ = ~begins | ((right == last) & (depth <= after))

    keys = np.full(len(row), None, object)
    for i in np.flatnonzero(open_):
        keys[i] = hashlib.md5(paths[row[i]][: depth[i] * TURN.itemsize]).digest()
    known = has_parent & ~open_[parent]
    return pd.DataFrame(
        {
            "key": keys,
            "parent_key": np.where(has_parent, keys[parent], None),
            "conv_id": smallest,
            "depth": depth,
            "parent_conv_id": pd.Series(smallest[parent], dtype="Int64").where(known),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": leaves[right + 1] - leaves[left],
            "saved_tokens": spoken[right + 1] - spoken[left] - n_convs * above - once,
            "ends_sha256": np.where(begins & (lengths[row] == depth), ends, NO_MEMBERS),
        }
    )


def conversation_paths(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """``conv_id, path`` for every conversation: its turns as :data:`TURN` records, in order."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    # the length keeps role and text apart
    digest = F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said).cast("binary"))
    record = F.concat(digest, F.lpad(F.hex(word_count(F.col(text))), 8, "0"))
    return (
        turns.where(F.col(conversation).isNotNull())
        .select(F.col(conversation).cast("long").alias("conv_id"), F.struct(F.col(order).alias("at"), record.alias("turn")).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t.turn), "")).alias("path"))
    )


def prefix_trie(
    turns: DataFrame,
    silent: DataFrame | None = None,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    block_paths: int = BLOCK_PATHS,
) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations, the empty one included.

    ``conv_id`` is the smallest member, that is, conversation which begins so,
    and with ``depth``, the number of turns, names the node; ``parent_conv_id``
    names the node one turn shorter. ``n_convs`` counts members, ``n_children``
    the distinct next turns, ``n_leaves`` the childless nodes below, itself
    included. ``saved_tokens`` is how many words need not be read again if every
    node is read once for all its members. ``ends_sha256`` hashes the ids of the
    members that end here, ascending and joined by commas.

    Turns are sorted by ``order``, null first, then arbitrarily but always alike;
    repeated rows are turns of their own; null roles and texts are empty. Rows
    without conversation id belong to no conversation. ``silent`` holds the ids
    (``conversation``) of more conversations, without turns. Other columns are
    ignored. No conversation at all gives an empty result. One conversation
    takes 20 bytes a turn in a single row.
    """
    members = conversation_paths(turns, conversation, order, role, text)
    if silent is not None:
        none = silent.select(F.col(conversation).cast("long").alias("conv_id"), F.lit(b"").alias("path"))
        members = members.unionByName(none.where("conv_id IS NOT NULL"))
    pieces = stored(
        members.groupBy("path", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n"),
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        ),
        "equal-conversations",
    )
    ends = ordered_sha256(pieces, "path", ["piece"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")
    paths = stored(
        pieces.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n")).join(ends, "path"),
        "distinct-conversations",
    )
    blocks = max(1, -(-paths.count() // block_paths))
    placed = stored(paths.repartitionByRange(blocks, "path").withColumn("block", F.spark_partition_id()), "sorted-paths")
    # one row per block: the last path of the block before it, and the first one of the block after it
    edges = placed.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    by_block = Window.orderBy("block")
    beside = edges.select(
        "block", F.array(F.lag("high").over(by_block), F.lead("low").over(by_block)).alias("paths")
    ).select("block", F.explode("paths").alias("path"))
    copies = beside.where("path IS NOT NULL").select(
        "path", F.lit(0).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n"), F.lit("").alias("ends_sha256"), "block"
    )
    parts = stored(placed.unionByName(copies).groupBy("block").applyInPandas(prefix_parts, _PARTS), "prefix-parts")
    spread = stored(
        parts.where("key IS NOT NULL").groupBy("key").agg(
            F.first("parent_key").alias("parent_key"),
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.lit(None).cast("long").alias("parent_conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.coalesce(F.min(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS)).alias("ends_sha256"),
        ),
        "spread-prefixes",
    )
    nodes = parts.where("key IS NULL").unionByName(spread)
    parents = spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    under = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("above"))
    columns = [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    ]
    return nodes.where("parent_key IS NULL").select(*columns).unionByName(under.select(*columns))
