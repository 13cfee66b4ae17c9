"""Pairs of neighbouring occupied cells, looked at closely only where it matters.

Comparing all points of neighbouring cells is quadratic where points are dense.
Here whole cells are compared first, by the boxes around their points:

* boxes farther apart than ``eps`` are done with;
* boxes that lie within ``eps`` of each other in full are *inside*: every point
  of one is a neighbour of every point of the other, whatever their number;
* of the pairs in between, at the rim, those with few points are left for a
  comparison of points, and those with many are split into smaller cells,
  which are compared again.

In a spot of ``n`` points per neighbourhood, a point is therefore compared with
about the square root of ``n`` others in two dimensions instead of all ``n``.
Every level is a join of cell tables; a level that no pair needs is never made.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densityscan.functions.distance import Metric, grid_cell
from densityscan.operators import regions
from densityscan.operators.neighbors import half_offsets
from densityscan.operators.points import Layout
from densityscan.runtime import cut_lineage

#: Comparing this many pairs of points costs about as much as splitting a pair of cells.
DIRECT_PAIRS = 4096

#: Sides are halved this many times in all; then points are compared, however many.
HALVINGS = 12

#: Distances this close to eps, relatively, are left to the points themselves.
_MARGIN = 1e-9

#: Level 0 copies every cell to its neighbours along at most this many axes.
START_AXES = 4

#: The largest dimension in which small cells still hold several points.
MAX_DIMS = 6


def applies(metric: Metric, dims: int) -> bool:
    """Whether cells can be compared by their boxes."""
    return metric.by_differences and metric.linked_side is not None and dims <= MAX_DIMS


@dataclass(frozen=True)
class CellTree:
    """Nested grids over positions (``_g.., _c.., pos_id, weight`` and any other columns).

    Cells of level 0 have ``side``, at least ``eps``; each level halves it ``bits`` times.
    """

    positions: DataFrame
    layout: Layout
    eps: float
    metric: Metric
    side: float
    bits: int

    @classmethod
    def build(
        cls, positions: DataFrame, layout: Layout, eps: float, metric: Metric, side: float | None = None, bits: int | None = None
    ) -> CellTree:
        side = side or eps * (1 + _MARGIN)
        finest = [
            grid_cell(F.col(c), side / 2**HALVINGS).alias(f"_x{i}") for i, c in enumerate(layout.coords)
        ]
        return cls(positions.select("*", *finest), layout, eps, metric, side, bits or (2 if layout.dims <= 2 else 1))

    @property
    def last(self) -> int:
        return HALVINGS // self.bits

    def cell(self, level: int) -> Column:
        """The cell of a position at a level."""
        shift = HALVINGS - self.bits * level
        return F.struct(
            *self.layout.keys,
            *[F.shiftright(F.col(f"_x{i}"), shift).alias(f"x{i}") for i in range(self.layout.dims)],
        )

    def parent(self, cell: str) -> Column:
        """The cell one level up that holds ``cell``."""
        return F.struct(
            *[F.col(f"{cell}.{k}") for k in self.layout.keys],
            *[F.shiftright(F.col(f"{cell}.x{i}"), self.bits).alias(f"x{i}") for i in range(self.layout.dims)],
        )

    def summary(self, level: int, extra: Sequence[Column] = ()) -> DataFrame:
        """``cell, n, weight``, the box around its positions and ``extra`` aggregates, for every occupied cell."""
        box = [f(c).alias(s + c) for c in self.layout.coords for f, s in ((F.min, "lo"), (F.max, "hi"))]
        return self.positions.groupBy(self.cell(level).alias("cell")).agg(
            F.count("*").alias("n"), F.sum("weight").alias("weight"), *box, *extra
        )

    def _judged(self, pairs: DataFrame) -> DataFrame:
        """Pairs of cells near each other (``l`` and ``r`` columns), with ``inside``."""
        def apart(c: str) -> Column:
            return F.greatest(F.lit(0.0), F.col(f"rlo{c}") - F.col(f"lhi{c}"), F.col(f"llo{c}") - F.col(f"rhi{c}"))

        def across(c: str) -> Column:
            return F.greatest(F.col(f"rhi{c}") - F.col(f"llo{c}"), F.col(f"lhi{c}") - F.col(f"rlo{c}"))

        def far(part) -> Column:
            return self.metric.distance([part(c) for c in self.layout.coords], [F.lit(0.0)] * self.layout.dims)

        boxes = [s + e + c for s in "lr" for e in ("lo", "hi") for c in self.layout.coords]
        near = pairs.where(far(apart) <= self.eps * (1 + _MARGIN))
        return near.withColumn("inside", far(across) <= self.eps * (1 - _MARGIN)).drop(*boxes)

    def start(self, cells: DataFrame) -> DataFrame:
        """Every unordered pair of near cells of level 0, each cell with itself included."""
        axes = range(min(self.layout.dims, START_AXES))
        keys = [*self.layout.keys, *[f"x{i}" for i in axes]]
        steps = F.array(*[F.struct(*[F.lit(s).alias(f"x{i}") for i, s in zip(axes, off)]) for off in half_offsets(len(axes))])
        left = _named(cells, "l").select("*", F.explode(steps).alias("step"))
        right = _named(cells, "r")
        cond = [
            F.col(f"lcell.{k}") + F.col(f"step.{k}") == F.col(f"rcell.{k}")
            if k.startswith("x")
            else F.col(f"lcell.{k}") == F.col(f"rcell.{k}")
            for k in keys
        ]
        still = reduce(lambda a, b: a & b, [F.col(f"step.x{i}") == 0 for i in axes])
        return self._judged(left.join(right, cond).where(~still | (F.col("lcell") <= F.col("rcell"))).drop("step"))

    def split(self, pairs: DataFrame, cells: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """The near pairs of cells of the next level (``cells``) within ``pairs``, whose columns ``carry`` stay."""
        inner = cells.withColumn("up", self.parent("cell"))
        over = pairs.select(F.col("lcell").alias("lup"), F.col("rcell").alias("rup"), *carry)
        both = over.join(_named(inner, "l"), "lup").join(_named(inner, "r"), "rup")
        once = (F.col("lup") != F.col("rup")) | (F.col("lcell") <= F.col("rcell"))
        return self._judged(both.where(once).drop("lup", "rup"))

    def members(self, levels: Sequence[int], *columns: str) -> DataFrame:
        """``at, <columns>``: every position once for each level, ``at`` being level and cell."""
        at = [F.struct(F.lit(level).alias("level"), self.cell(level).alias("cell")) for level in levels]
        return self.positions.select(F.explode(F.array(*at)).alias("at"), *columns)


def _named(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


@dataclass(frozen=True)
class NearCells:
    """What is left of all pairs of positions: pairs of cells, ``lat`` and ``rat``, each with its level.

    The pairs have columns ``inside``, ``ln, rn, lweight, rweight`` and those asked for.
    """

    tree: CellTree
    pairs: DataFrame
    levels: list[int]

    @classmethod
    def find(
        cls,
        tree: CellTree,
        extra: Sequence[Column] = (),
        needed: Column | None = None,
        start: tuple[DataFrame, int] | None = None,
        carry: Sequence[str] = (),
    ) -> NearCells:
        """Pairs of cells that are inside ``eps`` in full, or small enough to compare their positions.

        ``extra`` are more aggregates of every cell, and pairs without ``needed``
        (of ``l`` and ``r`` columns) are left out. ``start`` gives the pairs to
        begin with and their level, with columns ``carry`` to keep.
        """
        found, levels = [], []
        pairs, first = start or (tree.start(tree.summary(0, extra)), 0)
        for level in range(first, tree.last + 1):
            pairs = cut_lineage(pairs if needed is None else pairs.where(needed))
            split = ~F.col("inside") & (F.col("ln") * F.col("rn") > DIRECT_PAIRS) & F.lit(level < tree.last)
            at = [F.struct(F.lit(level).alias("level"), F.col(s + "cell").alias("cell")).alias(s + "at") for s in "lr"]
            found.append(pairs.where(~split).select("*", *at).drop("lcell", "rcell"))
            levels.append(level)
            many = pairs.where(split)
            if many.isEmpty():
                break
            pairs = tree.split(many, tree.summary(level + 1, extra), carry)
        return cls(tree, reduce(DataFrame.unionByName, found), levels)

    def compared(self) -> DataFrame:
        """One row, ``n``: how many pairs of positions have to be compared one by one."""
        return self.pairs.where("NOT inside").agg(F.coalesce(F.sum(F.col("ln") * F.col("rn")), F.lit(0)).alias("n"))

    def close_positions(self, columns: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
        """Pairs of positions at the rim within ``eps``, each once, with ``columns`` of both (``l`` and ``r``).

        Within one cell, every position is also paired with itself.
        """
        coords = self.tree.layout.coords
        members = self.tree.members(self.levels, "pos_id", *coords, *columns)
        rim = self.pairs.where("NOT inside").select("lat", "rat", *carry)
        both = rim.join(_named(members, "l"), "lat").join(_named(members, "r"), "rat")
        distance = self.tree.metric.distance(*[[F.col(s + c) for c in coords] for s in "lr"])
        once = (F.col("lat") != F.col("rat")) | (F.col("lpos_id") <= F.col("rpos_id"))
        return both.where(once & (distance <= self.tree.eps))


def neighbor_weights(
    positions: DataFrame, layout: Layout, eps: float, metric: Metric, wanted: str | None = None
) -> DataFrame:
    """``pos_id, n_neighbors``: the weight within ``eps`` of every position, its own included.

    No pairs are listed in dense spots: cells that lie wholly within ``eps`` add
    their sums. With ``wanted``, a boolean column of ``positions``, only those
    positions are counted.
    """
    if wanted is None and regions.applies(metric, layout.dims):
        return regions.neighbor_weights(positions, layout, eps, metric)
    tree = CellTree.build(positions, layout, eps, metric)
    own = [wanted] if wanted else []
    near = NearCells.find(
        tree, [F.count_if(c).alias("asked") for c in own], F.col("lasked") + F.col("rasked") > 0 if wanted else None
    )
    inside = near.pairs.where("inside")
    whole = inside.select(F.col("lat").alias("at"), F.col("rweight").alias("w")).unionByName(
        inside.where("lat != rat").select(F.col("rat").alias("at"), F.col("lweight").alias("w"))
    ).groupBy("at").agg(F.sum("w").alias("w"))
    parts = both_ways(near.close_positions(["weight", *own]), ["weight"], own).withColumnRenamed("weight", "w").unionByName(
        tree.members(near.levels, "pos_id", *own).join(whole, "at").select("pos_id", *own, "w")
    )
    return parts.where(wanted or "true").groupBy("pos_id").agg(F.sum("w").alias("n_neighbors"))


def both_ways(close: DataFrame, theirs: Sequence[str], own: Sequence[str] = ()) -> DataFrame:
    """``pos_id``, its ``own`` columns and ``theirs`` of its neighbour, for both positions of every pair.

    A position that is paired with itself appears once.
    """
    ends = [
        F.struct(
            F.col(a + "pos_id").alias("pos_id"), *[F.col(a + c).alias(c) for c in own], *[F.col(b + c).alias(c) for c in theirs]
        )
        for a, b in ("lr", "rl")
    ]
    alone = F.col("lpos_id") == F.col("rpos_id")
    return close.select(F.explode(F.when(alone, F.array(ends[0])).otherwise(F.array(*ends))).alias("p")).select("p.*")
