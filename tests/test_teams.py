"""National teams against trying every line-up, and against the rules that any team must keep."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

from roster_analytics.operators.assignment import best_assignment, best_teams
from roster_analytics.plans import teams


def largest_sum(ratings: dict[tuple[int, str], int], members: list[int], slots: list[str]) -> int | None:
    sums = [sum(ratings[m, s] for m, s in zip(chosen, slots)) for chosen in permutations(members, len(slots)) if all((m, s) in ratings for m, s in zip(chosen, slots))]
    return max(sums, default=None)


def test_teams_match_every_line_up(spark):
    rng, slots, rows = random.Random(4), ["a", "b", "c"], []
    for team in range(40):
        for member in range(rng.randint(2, 7)):
            rows += [(team or None, member, slot, rng.randint(0, 6)) for slot in slots if rng.random() < 0.6]
    found = defaultdict(list)
    for r in best_teams(spark.createDataFrame(rows, "team int, member long, slot string, rating int"), ["team"], "member", slots).collect():
        found[r["team"]].append(r)
    for team in {r[0] for r in rows}:
        ratings = {(m, s): v for t, m, s, v in rows if t == team}
        wanted, own = largest_sum(ratings, sorted({m for m, _ in ratings}), slots), found.pop(team, [])
        assert (wanted is None) == (not own)
        if own:
            assert sorted(r["slot"] for r in own) == slots and len({r["member"] for r in own}) == 3
            assert all(ratings[r["member"], r["slot"]] == r["rating"] and r["total_rating"] == wanted for r in own)
            assert sum(r["rating"] for r in own) == wanted
    assert not found


def test_one_member_cannot_fill_two_slots():
    assert best_assignment([(1, 0, 9), (1, 1, 9)], 2) is None
    assert sorted(best_assignment([(1, 0, 9), (1, 1, 8), (2, 0, 5), (3, 1, 1)], 2)) == [(1, 1, 8), (2, 0, 5)]


def test_stored_teams_keep_the_rules(spark, odd_dir):
    ratings = {(r["year"], r["nationality"], r["sofifa_id"], r["slot"]): r["rating"] for r in teams.slot_ratings(spark.read.parquet(f"{odd_dir}/player_snapshots.parquet")).collect()}
    found = defaultdict(list)
    for r in teams.best_national_elevens(spark, odd_dir).collect():
        assert ratings[r["year"], r["nationality"], r["sofifa_id"], r["slot"]] == r["rating"]
        found[r["year"], r["nationality"]].append(r)
    assert found
    for own in found.values():
        assert len(own) == len({r["sofifa_id"] for r in own}) == len({r["slot"] for r in own}) == 11
        assert {r["total_rating"] for r in own} == {sum(r["rating"] for r in own)}
