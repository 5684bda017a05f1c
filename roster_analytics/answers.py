"""The five questions as plain Python values, for callers who want answers rather than frames.

Each function runs the matching DataFrame question and collects only its few result rows
(at most ``k``, or one per kind). When fewer rows exist than asked for, a notice is logged and
all of them are returned; the position and nationality answers raise ``TypeError`` when no
non-NULL value exists, as a missing answer cannot be represented by a name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from roster_analytics.plans import questions

log = logging.getLogger(__name__)


def _ranked(df: DataFrame, column: str, k: int, what: str) -> list:
    values = [r[column] for r in df.orderBy("rank").collect()]
    if len(values) < k:
        log.warning("%d larger than the number of %s; returning all %d", k, what, len(values))
    return values


def top_players(players: DataFrame, k: int) -> list[str]:
    """Long names of the ``k`` most improved name matches from 2015 to 2020."""
    return _ranked(questions.most_improved_players(players, k), "long_name", k, "players")


def clubs_with_expiring_contracts(players: DataFrame, k: int, year: int) -> list[str | None]:
    """The ``k`` clubs of ``year`` with the most distinct players whose contract ends in 2021."""
    return _ranked(questions.clubs_by_expiring_contracts(players, k, year), "club", k, "clubs")


def largest_clubs(players: DataFrame, k: int, year: int) -> list[str | None]:
    """The ``k`` (at least 5) largest clubs of ``year``; logs a notice when all clubs are equal."""
    ranked = questions.largest_clubs(players, k, year)
    if questions.clubs_all_equal(players, year):
        log.warning("all clubs of %s have the same number of players", year)
    return _ranked(ranked, "club", k, "clubs")


def popular_positions(players: DataFrame, year: int | str) -> dict[str, str]:
    """{"nation": most popular national-team position, "team": most popular club position}."""
    found = {r["kind"]: r["position"] for r in questions.popular_positions(players, year).collect()}
    if set(found) != {"nation", "team"}:
        raise TypeError("no non-NULL position to report")
    return {"nation": found["nation"], "team": found["team"]}


def popular_nationality(players: DataFrame, year: int | str) -> str:
    """The most popular non-NULL nationality of ``year`` (or ``"all"``)."""
    rows = questions.popular_nationality(players, year).collect()
    if not rows:
        raise TypeError("no non-NULL nationality to report")
    return rows[0]["nationality"]
