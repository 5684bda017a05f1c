"""Rows that no other row beats: at least as good in two small integer scores, at most as dear in two prices.

Comparing all pairs of a group would grow with the square of its rows. Instead, rows of equal scores are first
cut down to those that no cheaper one of them beats. Each of the rest is then held against blocks of scores: the
range of a score is halved again and again, so that all scores from some value up are a few such blocks, and a
running minimum along the first price finds the cheapest row of a block. The work grows with the rows times the
square of the logarithm of the score range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.sources.scratch import stored


def _blocks_holding(place: str, levels: int) -> str:
    """SQL for every block (level, number) that holds ``place``."""
    return f"transform(sequence(0, {levels}), l -> struct(l, shiftright({place}, l) as n))"


def _blocks_up_to(place: str, levels: int) -> str:
    """SQL for the blocks that together hold the places 0 to ``place``."""
    found = f"filter(sequence(0, {levels}), l -> shiftright({place} + 1, l) % 2 = 1)"
    return f"transform({found}, l -> struct(l, shiftright({place} + 1, l) - 1 as n))"


def unbeaten(rows: DataFrame, within: Sequence[str], scores: tuple[str, str], prices: tuple[str, str]) -> DataFrame:
    """The ``rows`` that no other row of their ``within`` group beats.

    A row beats another if its ``scores`` are at least as high, its ``prices`` at most as high, and one of the four
    differs. So rows equal in all four stay or go together. Rows with a NULL in one of the four, or in ``within``, are left out.
    """
    first, second = prices
    four = [*scores, *prices]
    cheapest = rows.dropna(subset=[*within, *four]).groupBy(*within, *scores, first).agg(F.min(second).alias(second))
    dearer = Window.partitionBy(*within, *scores).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    steps = stored(cheapest.withColumn("_least", F.min(second).over(dearer)).where(f"_least is null or {second} < _least").drop("_least"), "unbeaten-steps")
    ends = steps.agg(*(f(c) for c in scores for f in (F.min, F.max))).first()
    if ends[0] is None:
        return rows.where(F.lit(False))
    levels = max(int(ends[1] - ends[0]), int(ends[3] - ends[2])).bit_length()
    # Places count down from the highest score, so that smaller is better in all parts of a point.
    placed = steps.withColumns({"_a": F.lit(ends[1]) - F.col(scores[0]), "_b": F.lit(ends[3]) - F.col(scores[1])})
    point = F.struct(second, first, "_a", "_b")

    def in_blocks(blocks, held) -> DataFrame:
        one = placed.select(*within, first, point.alias("_own"), held.alias("_held"), F.explode(F.expr(blocks("_a", levels))).alias("_block_a"), "_b")
        return one.withColumn("_block_b", F.explode(F.expr(blocks("_b", levels)))).drop("_b")

    both = in_blocks(_blocks_holding, point).union(in_blocks(_blocks_up_to, F.lit(None)))
    so_far = Window.partitionBy(*within, "_block_a", "_block_b").orderBy(first).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = both.withColumn("_best", F.min("_held").over(so_far)).where("_held is null").groupBy(*within, "_own").agg(F.min("_best").alias("_best"))
    # Whatever beats a point comes before it in the order of points, so an unbeaten one finds only itself.
    winners = best.where("_best = _own").select(
        *within, (F.lit(ends[1]) - F.col("_own._a")).alias(scores[0]), (F.lit(ends[3]) - F.col("_own._b")).alias(scores[1]),
        F.col(f"_own.{first}").alias(first), F.col(f"_own.{second}").alias(second))
    return rows.join(winners, [*within, *four], "left_semi")
