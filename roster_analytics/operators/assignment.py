"""Filling every slot of a team with a different member so that the ratings add up to the most."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def best_assignment(ratings: Iterable[tuple[object, int, int]], n_slots: int) -> list[tuple[object, int, int]] | None:
    """(member, slot, rating) for each slot from 0, with the largest sum; None if the slots can't all be filled.

    ``ratings`` are such triples for whatever a member can play. Members are taken in turn, and for each set of
    filled slots the best sum so far is kept, with the slot that the member took in it.
    """
    sets = np.arange(1 << n_slots)
    best = np.where(sets == 0, 0, -1)  # -1: no way to fill exactly these slots yet
    offers: dict[object, list[tuple[int, int]]] = {}
    for member, slot, rating in ratings:
        offers.setdefault(member, []).append((slot, rating))
    taken = []
    for own in offers.values():
        sums, slots = best.copy(), np.full(len(sets), -1, np.int8)
        for slot, rating in own:
            filled = sets[sets >> slot & 1 == 1]
            before = best[filled ^ 1 << slot]
            better = (before >= 0) & (before + rating > sums[filled])
            sums[filled[better]], slots[filled[better]] = before[better] + rating, slot
        best = sums
        taken.append(slots)
    if best[-1] < 0:
        return None
    chosen, left = [], len(sets) - 1
    for (member, own), slots in zip(reversed(offers.items()), reversed(taken)):
        slot = int(slots[left])
        if slot >= 0:
            chosen.append((member, slot, dict(own)[slot]))
            left ^= 1 << slot
    return chosen


def best_teams(ratings: DataFrame, teams: Sequence[str], member: str, slots: Sequence[str]) -> DataFrame:
    """(*teams, slot, member, rating, total_rating): the best eleven, or however many ``slots``, of every team.

    ``ratings`` holds a row per member of a team and slot that it can fill, with its rating from 0 up. With n slots only
    the n best of each matter: whoever ranks lower could give way to one of them who isn't placed. So a
    team comes to its task with at most n * n rows, whatever its size. Teams that can't fill all slots have no rows.
    """
    ranked = Window.partitionBy(*teams, "slot").orderBy(F.desc("rating"), member)
    short = ratings.where(F.col("slot").isin(*slots)).withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= len(slots)).drop("_rank")

    def choose(rows: pa.Table) -> pa.Table:
        offers = zip(rows[member].to_pylist(), (slots.index(s) for s in rows["slot"].to_pylist()), rows["rating"].to_pylist())
        chosen = best_assignment(offers, len(slots)) or []
        total = sum(rating for _, _, rating in chosen)
        found = [{**{t: rows[t][0].as_py() for t in teams}, "slot": slots[s], member: m, "rating": r, "total_rating": total} for m, s, r in chosen]
        kinds = [pa.field(c, rows.schema.field(c if c != "total_rating" else "rating").type) for c in kind.fieldNames()]
        return pa.Table.from_pylist(found, pa.schema(kinds))

    columns = [ratings.schema[c] for c in (*teams, "slot", member, "rating")]
    kind = StructType([*columns, StructField("total_rating", ratings.schema["rating"].dataType)])
    return short.groupBy(*teams).applyInArrow(choose, kind)
