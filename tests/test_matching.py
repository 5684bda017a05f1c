"""Names that are close against comparing all pairs."""

from __future__ import annotations

import random

from roster_analytics.operators.fuzzy import close_names
from roster_analytics.plans.matching import match_players


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_close_names_match_all_pairs(spark):
    rng = random.Random(2)
    names = ["", "a", "ab", *("".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(120))]
    left, right = ([(i, i % 2, name) for i, name in enumerate(rng.sample(names, len(names)))] for _ in range(2))
    for edits in (1, 2):
        wanted = sorted((i, j, distance(a, b)) for i, k, a in left for j, m, b in right if k == m and distance(a, b) <= edits)
        found = close_names(spark.createDataFrame([*left, (999, 0, None)], "i long, k int, a string"), spark.createDataFrame([*right, (999, 0, None)], "j long, k int, b string"), ["k"], "a", "b", edits)
        assert sorted((r["i"], r["j"], r["distance"]) for r in found.collect()) == wanted


def test_records_find_their_players(spark):
    players = spark.createDataFrame(
        [(7, "Ana Sol", "Qa", "1990-01-02"), (8, "Ann Sol", "Qa", "1990-05-05"), (9, "Ana Sol", "Qa", "1991-01-01"), (6, "ÁnnSol", "Qa", "1990-07-07")],
        "sofifa_id long, long_name string, nationality string, dob string")
    records = spark.createDataFrame(
        [(1, "ana-sol", "Qa", "1990"), (2, "Ana Sol", "Qa", "19"), (3, "Ana Sol", "Qe", "1990"), (4, None, "Qa", "1990"), (5, "Ana Sol", "Qa", None)],
        "record_id long, name string, country string, born string")
    found = {r["record_id"]: tuple(r)[2:] for r in match_players(records, players).collect()}
    assert found == {1: (3, 7, 0), 2: (4, 7, 0), 3: (0, None, None), 4: (0, None, None), 5: (0, None, None)}


def test_few_keys_for_a_name(spark):
    from roster_analytics.operators.fuzzy import _places

    assert len(spark.createDataFrame([("abcdefghijklmno",)], "a string").select(_places("a", 2)).first()[0]) <= 19
