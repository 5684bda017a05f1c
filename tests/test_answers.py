"""The Python-value answers on frames built here."""

from __future__ import annotations

import pytest

from roster_analytics import answers


@pytest.fixture(scope="module")
def players(spark):
    rows = [(2018, "a", "A", "ST", "SUB", "X"), (2018, "b", "A", "ST", "GK", "X"), (2018, "c", "B", None, "GK", "Y"),
            (2018, "d", "C", None, None, None), (2018, "e", "D", None, None, None), (2018, "f", "E", None, None, None)]
    return spark.createDataFrame(rows, "year long, long_name string, club string, nation_position string, "
                                       "team_position string, nationality string")


def test_largest_clubs_list(players):
    assert answers.largest_clubs(players, 5, 2018) == ["A", "B", "C", "D", "E"]
    assert answers.largest_clubs(players, 9, 2018) == ["A", "B", "C", "D", "E"]


def test_positions_dict(players):
    assert answers.popular_positions(players, 2018) == {"nation": "ST", "team": "GK"}


def test_nationality_string(players):
    assert answers.popular_nationality(players, "all") == "X"


def test_missing_answers_raise(players):
    empty = players.where("year = 1900")
    with pytest.raises(TypeError):
        answers.popular_nationality(empty, 2018)
    with pytest.raises(TypeError):
        answers.popular_positions(empty, 2018)
