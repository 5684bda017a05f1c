"""The five questions on small frames built here, including argument errors and edge cases."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from roster_analytics.plans import questions as q
from roster_analytics.schema import SKILL_COLUMNS

YEARS = range(2015, 2021)
CLUBS = ["Dockside", "Hilltop Rovers", "Mill Lane", "Old Quarry", "Salt Marsh United", None]
NATIONS = ["Orvania", "Pellmark", "Quillia", None]
POSITIONS = ["CB", "GK", "LW", "ST", None]
ROSTER = "year long, long_name string, club string, contract_valid_until long, nationality string, nation_position string, team_position string"


def skills_frame(spark, rows):
    schema = "year long, short_name string, long_name string, " + ", ".join(f"{c} long" for c in SKILL_COLUMNS)
    return spark.createDataFrame([(y, s, n) + (v,) * len(SKILL_COLUMNS) for y, s, n, v in rows], schema)


@pytest.fixture(scope="module")
def rows():
    """A made-up roster with repeated rows, namesakes at several clubs, and gaps in every column."""
    rng = random.Random(11)
    drawn = [
        (rng.choice(YEARS), f"Player {rng.randint(1, 60)}", rng.choices(CLUBS, [9, 7, 5, 3, 2, 2])[0], rng.choice([2020, 2021, 2021, None]),
         rng.choices(NATIONS, [5, 3, 2, 6])[0], rng.choice(POSITIONS), rng.choices(POSITIONS, [2, 1, 3, 5, 6])[0])
        for _ in range(700)]
    return drawn + drawn[:40]


@pytest.fixture(scope="module")
def roster(spark, rows):
    return spark.createDataFrame(rows, ROSTER).cache()


def by_players(rows, column):
    """Values of a column from the one with the most different players down; ties in text order, no value last."""
    players = defaultdict(set)
    for row in rows:
        players[row[column]].add(row[1])
    return sorted(players, key=lambda v: (-len(players[v]), v is None, v or ""))


def of_year(rows, year):
    return [r for r in rows if year in ("all", r[0])]


def names(df, column):
    return [r[column] for r in df.orderBy("rank").collect()]


def test_most_improved_values(spark):
    start, gains = {"Arlo": 31, "Bea": 44, "Cy": 52}, {"Arlo": 7, "Bea": 26, "Cy": -3}
    df = skills_frame(spark, [(2015, n[0], n, v) for n, v in start.items()] + [(2020, n[0], n, v + gains[n]) for n, v in start.items()] + [(2015, "D", "Gone", 5)])
    rows = q.most_improved_players(df, 10).orderBy("rank").collect()
    assert [(r.long_name, r.improvement) for r in rows] == [("Bea", 40 * 26), ("Arlo", 40 * 7), ("Cy", -40 * 3)]
    assert names(q.most_improved_players(df, 2), "long_name") == ["Bea", "Arlo"]


def test_namesakes_multiply_and_nulls_rank_last(spark):
    df = skills_frame(spark, [
        (2015, "x", "X", 10), (2015, "x", "X", 20), (2020, "x", "X", 30), (2020, "x", "X", 40),
        (2015, "y", "Y", 10), (2020, "y", "Y", None),
    ])
    rows = q.most_improved_players(df, 10).orderBy("rank").collect()
    assert [(r.long_name, r.improvement) for r in rows] == [
        ("X", 1200), ("X", 800), ("X", 800), ("X", 400), ("Y", None)]


def test_best_improvements_match_all_pairs(spark):
    rnd = random.Random(3)
    rows = [(y, "n", f"name{rnd.randint(0, 3)}", rnd.choice([None, *range(20, 90)]))
            for y in (2015, 2020) for _ in range(40)]
    df = skills_frame(spark, rows)
    got = [(r.long_name, r.improvement) for r in q.most_improved_players(df, 25).orderBy("rank").collect()]
    pairs = []
    for y1, s1, n1, v1 in rows:
        for y2, s2, n2, v2 in rows:
            if y1 == 2015 and y2 == 2020 and n1 == n2:
                pairs.append((n1, None if v1 is None or v2 is None else 40 * (v2 - v1)))
    pairs.sort(key=lambda p: (p[1] is None, -(p[1] or 0), p[0]))
    assert got == pairs[:25]


@pytest.mark.parametrize("year", [2016, 2019])
def test_expiring_contracts(roster, rows, year):
    ending = [r for r in of_year(rows, year) if r[3] == 2021]
    for k in (1, 3, 20):
        assert names(q.clubs_by_expiring_contracts(roster, k, year), "club") == by_players(ending, 2)[:k]


@pytest.mark.parametrize("year", [2015, 2018])
def test_largest_clubs(roster, rows, year):
    for k in (5, 20):
        assert names(q.largest_clubs(roster, k, year), "club") == by_players(of_year(rows, year), 2)[:k]
    assert q.clubs_all_equal(roster, year) is False


def test_equal_clubs(spark):
    twice = [(2017, f"{club} {n}", club) for club in CLUBS[:5] for n in (1, 2, 2)]  # the second player's row is repeated
    df = spark.createDataFrame(twice, "year long, long_name string, club string")
    assert names(q.largest_clubs(df, 5, 2017), "club") == CLUBS[:5]
    assert q.clubs_all_equal(df, 2017) is True


def test_null_club_is_ranked(spark):
    rows = [(2018, "a", None), (2018, "b", None), (2018, "c", "Z")]
    df = spark.createDataFrame(rows, "year long, long_name string, club string")
    assert names(q.largest_clubs(df, 5, 2018), "club") == [None, "Z"]


@pytest.mark.parametrize("year", [2016, 2020, "all"])
def test_most_popular(roster, rows, year):
    top = lambda column: by_players([r for r in of_year(rows, year) if r[column] is not None], column)[0]
    assert {r.kind: r.position for r in q.popular_positions(roster, year).collect()} == {"nation": top(5), "team": top(6)}
    assert [r.nationality for r in q.popular_nationality(roster, year).collect()] == [top(4)]


def test_all_counts_names_once_across_years(spark):
    rows = [(y, "x", "X") for y in YEARS] + [(2015, "y1", "Y"), (2015, "y2", "Y")]
    df = spark.createDataFrame(rows, "year long, long_name string, nationality string")
    assert [r.nationality for r in q.popular_nationality(df, "all").collect()] == ["Y"]


def test_year_filter_applies(spark):
    rows = [(2015, "a", "P"), (2016, "b", "Q"), (2016, "c", "Q")]
    df = spark.createDataFrame(rows, "year long, long_name string, nationality string")
    assert q.popular_nationality(df, 2015).collect()[0].nationality == "P"
    assert q.popular_nationality(df, 2016).collect()[0].nationality == "Q"


@pytest.mark.parametrize("k", [None, "abc", 1.5, -2, 0, True])
def test_bad_counts(roster, k):
    with pytest.raises(TypeError):
        q.most_improved_players(roster, k)
    with pytest.raises(TypeError):
        q.clubs_by_expiring_contracts(roster, k, 2017)


@pytest.mark.parametrize("k", [None, 1, "abc", -2, 0, 4])
def test_bad_counts_largest(roster, k):
    with pytest.raises(TypeError):
        q.largest_clubs(roster, k, 2018)


@pytest.mark.parametrize("year", [None, -1, 2023, 1.5, "abc"])
def test_bad_years(roster, year):
    with pytest.raises(TypeError):
        q.clubs_by_expiring_contracts(roster, 5, year)
    with pytest.raises(TypeError):
        q.largest_clubs(roster, 5, year)
    with pytest.raises(TypeError):
        q.popular_positions(roster, year)


@pytest.mark.parametrize("table", [["abc"], "abc", 2])
def test_bad_tables(table):
    for call in (lambda: q.most_improved_players(table, 3), lambda: q.clubs_by_expiring_contracts(table, 5, 2017),
                 lambda: q.largest_clubs(table, 5, 2018), lambda: q.popular_positions(table, 2019),
                 lambda: q.popular_nationality(table, 2020)):
        with pytest.raises(TypeError):
            call()


def test_no_row_when_every_value_is_null(spark):
    rows = [(2020, "a", None), (2020, "b", None)]
    df = spark.createDataFrame(rows, "year long, long_name string, nationality string")
    assert q.popular_nationality(df, 2020).collect() == []
