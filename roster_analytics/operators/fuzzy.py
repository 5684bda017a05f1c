"""Joins on names that differ in a few letters.

A name is cut into one more piece than letters may differ, so at least one piece stands unchanged in any name
that is close enough, moved by no more than the letters inserted or deleted before it. The pieces with their
place and the length of the name are the keys of an ordinary join, whose few pairs are then compared in full.
Of the places where a piece could stand, only those are tried that leave too few changes before and after it to
spoil every other piece: if more were needed on one side, a piece on the other side would stand unchanged too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(name: str, edits: int) -> Column:
    """Hashes of (length, piece, text) of the ``edits`` + 1 pieces of ``name``."""
    start = lambda i: f"({i} * length({name}) div {edits + 1})"
    text = f"substring({name}, int({start('i')}) + 1, int({start('(i + 1)')} - {start('i')}))"
    return F.expr(f"transform(sequence(0, {edits}), i -> xxhash64(length({name}), i, {text}))")


def _places(name: str, edits: int) -> Column:
    """Hashes of (length, piece, text) of every piece that a name at most ``edits`` from ``name`` could share with it."""
    start = lambda i: f"int({i} * l div {edits + 1})"
    at, size = f"({start('i')} + moved)", f"({start('(i + 1)')} - {start('i')})"
    fits = f"{at} >= 0 and {at} + {size} <= length({name})"
    few = f"abs(moved) <= i and abs(moved - (length({name}) - l)) <= {edits} - i"
    one = f"if({few} and {fits}, xxhash64(l, i, substring({name}, {at} + 1, {size})), null)"
    moves = f"flatten(transform(sequence(0, {edits}), i -> transform(sequence(-{edits}, {edits}), moved -> {one})))"
    lengths = f"sequence(greatest(0, length({name}) - {edits}), length({name}) + {edits})"
    return F.expr(f"array_distinct(array_compact(flatten(transform({lengths}, l -> {moves}))))")


def close_names(left: DataFrame, right: DataFrame, keys: Sequence[str], name: str, other_name: str, edits: int = 2) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose names are at most ``edits`` single-letter changes apart, with ``distance``.

    A changed letter is one inserted, deleted or replaced. Rows with a NULL name or key have no partner. Each pair
    comes once, however many pieces it shares; repeated rows are paired each.
    """
    asked = left.withColumn("_left", F.monotonically_increasing_id()).withColumn("_piece", F.explode(_places(name, edits)))
    held = right.withColumn("_right", F.monotonically_increasing_id()).withColumn("_piece", F.explode(_pieces(other_name, edits)))
    near = asked.join(held, [*keys, "_piece"]).withColumn("distance", F.levenshtein(name, other_name, edits)).where("distance >= 0")
    return near.drop("_piece").dropDuplicates(["_left", "_right"]).drop("_left", "_right")
