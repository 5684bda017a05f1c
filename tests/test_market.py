"""Bargains and replacements against comparing all pairs, and stays of a few made-up careers."""

from __future__ import annotations

import random

from roster_analytics.operators.dominance import unbeaten
from roster_analytics.plans.market import cheapest_replacements
from roster_analytics.plans.stays import club_stays, staying_shares


def test_unbeaten_rows_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("ab"), rng.randint(-3, 9), rng.randint(0, 40), rng.randint(1, 12), rng.randint(1, 12)) for i in range(600)]
    rows += rows[:50] + [(900, "a", None, 99, 1, 1), (901, None, 99, 99, 1, 1), (902, "c", 0, 0, 5, 5)]
    beats = lambda x, y: x[1] == y[1] and x[2:] != y[2:] and x[2] >= y[2] and x[3] >= y[3] and x[4] <= y[4] and x[5] <= y[5]
    whole = [r for r in rows if None not in r]
    wanted = sorted(r for r in whole if not any(beats(other, r) for other in whole))
    frame = spark.createDataFrame(rows, "id long, kind string, skill int, promise int, price int, wage int")
    found = unbeaten(frame, ["kind"], ("skill", "promise"), ("price", "wage"))
    assert sorted(tuple(r[c] for c in frame.columns) for r in found.collect()) == wanted and len(wanted) > 20
    assert unbeaten(frame.limit(0), ["kind"], ("skill", "promise"), ("price", "wage")).isEmpty()


def test_replacements_match_all_pairs(spark):
    rng = random.Random(8)
    # Few clubs and one that holds most cheap players, so that many cheapest ones are of the own club.
    players = [(i, rng.choice("AAAB" if i % 3 else "CDE"), rng.randint(50, 56), rng.randint(1, 5) * (1 if i % 3 else 4), rng.sample(["GK", "ST", "LW", "CB"], rng.randint(1, 3))) for i in range(300)]
    wanted = set()
    for pid, club, overall, _, positions in players:
        fit = sorted((wage, -rating, cid) for cid, other, rating, wage, own in players if other != club and rating >= overall and set(own) & set(positions))
        wanted |= {(pid, club, rank, cid, -rating, wage) for rank, (wage, rating, cid) in enumerate(fit[:3], 1)}
    frame = spark.createDataFrame(players, "sofifa_id long, club string, overall int, wage_eur int, positions array<string>")
    found = [tuple(r) for r in cheapest_replacements(frame, 3).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_stays_that_never_ended_count_while_they_lasted(spark):
    career = lambda player, clubs: [(player, 2015 + i, club) for i, club in enumerate(clubs) if club != "?"]
    rows = (career(1, ["X", "A", "A", "B"]) + career(2, ["X", "A", "A", "A"]) + career(3, ["A", "A", "X", "?", "A"]) + career(4, [None, " A", "?", "A"])
            + [(5, 2015, "X"), (5, 2016, "A"), (5, 2016, "B"), (5, 2017, "A")])  # player 5's club of 2016 is not certain
    stays = club_stays(spark.createDataFrame(rows, "sofifa_id long, year int, club string"))
    assert {tuple(r) for r in stays.where("club = 'A'").collect()} == {(1, "A", 2, True), (2, "A", 3, False), (4, "A", 1, False)}
    shares = {r["years"]: (r["n_observed"], r["n_left"], r["share_staying"]) for r in staying_shares(stays).where("club = 'A'").collect()}
    assert shares == {1: (2, 0, 1.0), 2: (2, 1, 0.5)}
