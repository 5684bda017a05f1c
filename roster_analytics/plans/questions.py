"""The five standard roster questions, as lazy DataFrames over player rows.

Each question validates its arguments first (``TypeError`` on a bad count, year or frame),
then builds a plan from the operators. Ranked answers carry a ``rank`` column numbered from 1;
ties are broken on the answer text in code-point order with NULL last.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.scores import skill_total
from roster_analytics.operators.cleaning import prepare_players
from roster_analytics.operators.counting import distinct_count_by, mode_by_distinct, uniform_group_sizes
from roster_analytics.operators.filtering import filter_snapshot
from roster_analytics.operators.pairing import best_improvements
from roster_analytics.operators.ranking import top_k
from roster_analytics.operators.validation import ALL_YEARS, check_count, check_frame, check_year
from roster_analytics.schema import SKILL_COLUMNS
from roster_analytics.sources.scratch import checkpoint_root
from roster_analytics.sources.tables import snapshots

log = logging.getLogger(__name__)

NAME_KEYS = ["long_name", "short_name"]


def _club_order():
    return [F.col("n_players").desc(), F.col("club").asc_nulls_last()]


def most_improved_players(
    players: DataFrame,
    k: int = 4,
    from_year: int = 2015,
    to_year: int = 2020,
    keys=NAME_KEYS,
    stage_scores: bool = False,
) -> DataFrame:
    """The ``k`` (name pair, later year) matches whose skill total rose most: rank, long_name, improvement.

    Rows of the two years are matched on ``keys`` (names by default); every match counts, so
    namesakes and repeated rows give several candidates. NULL improvements rank last.
    ``stage_scores`` writes the (keys, year, score) projection to the checkpoint folder first, so
    an expensive input (such as ratings resolved on the fly) is computed once, not per branch.
    """
    check_count(k, 1)
    check_frame(players, ["year", *keys, *SKILL_COLUMNS])
    scored = players.where(F.col("year").isin(from_year, to_year)).select(
        "year", *keys, skill_total().alias("score")
    )
    if stage_scores:
        checkpoint_root(players.sparkSession)
        scored = scored.checkpoint(eager=True)
    candidates = best_improvements(scored, keys, from_year, to_year, k)
    order = [F.col("improvement").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]
    return top_k(candidates, order, k).select("rank", "long_name", "improvement")


def clubs_by_expiring_contracts(
    players: DataFrame, k: int = 5, year: int = 2017, contract_year: int = 2021
) -> DataFrame:
    """The ``k`` clubs of ``year`` with the most distinct players whose contract ends in ``contract_year``."""
    check_count(k, 1)
    check_year(year)
    check_frame(players, ["year", "club", "long_name", "contract_valid_until"])
    rows = filter_snapshot(players, year, {"contract_valid_until": contract_year})
    counts = distinct_count_by(rows, ["club"])
    return top_k(counts, _club_order(), k).select("rank", "club", "n_players")


def club_counts(players: DataFrame, year: int) -> DataFrame:
    """Distinct players per club of one year (a NULL club is a group)."""
    return distinct_count_by(filter_snapshot(players, year), ["club"])


def largest_clubs(players: DataFrame, k: int = 6, year: int = 2018) -> DataFrame:
    """The ``k`` (at least 5) clubs of ``year`` with the most distinct players: rank, club, n_players."""
    check_count(k, 5)
    check_year(year)
    check_frame(players, ["year", "club", "long_name"])
    return rank_clubs(club_counts(players, year), k)


def rank_clubs(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of per-club counts: most players first, then club name, NULL last."""
    return top_k(counts, _club_order(), k).select("rank", "club", "n_players")


def counts_all_equal(counts: DataFrame) -> bool:
    """Whether every club in ``counts`` holds the same number of players (true with no clubs)."""
    row = uniform_group_sizes(counts, []).first()
    return True if row is None else bool(row["all_equal"])


def clubs_all_equal(players: DataFrame, year: int = 2018) -> bool:
    """Whether every club of ``year`` holds the same number of distinct players (true with no clubs)."""
    check_year(year)
    return counts_all_equal(club_counts(players, year))


def popular_positions(players: DataFrame, year: int | str = 2019) -> DataFrame:
    """Most popular non-NULL national-team ('nation') and club ('team') position: kind, position, n_players."""
    check_year(year, allow_all=True)
    check_frame(players, ["year", "long_name", "nation_position", "team_position"])
    rows = filter_snapshot(players, year)
    return mode_by_distinct(position_pairs(rows), "position", by=["kind"], value_alias="position")


def position_pairs(rows: DataFrame, extra=()) -> DataFrame:
    """One (kind, position) row per input row and kind, unpivoted in a single scan."""
    pairs = F.array(
        F.struct(F.lit("nation").alias("kind"), F.col("nation_position").alias("position")),
        F.struct(F.lit("team").alias("kind"), F.col("team_position").alias("position")),
    )
    return rows.select(*extra, "long_name", F.inline(pairs))


def popular_nationality(players: DataFrame, year: int | str = 2020) -> DataFrame:
    """Most popular non-NULL nationality by distinct players: nationality, n_players (no row if none)."""
    check_year(year, allow_all=True)
    check_frame(players, ["year", "long_name", "nationality"])
    rows = filter_snapshot(players, year)
    return mode_by_distinct(rows, "nationality", value_alias="nationality")


# ---------------------------------------------------------------- jobs over a data folder


def _skill_rows(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    raw = snapshots(spark, data_dir)
    return prepare_players(raw, columns=[*extra, "year", *SKILL_COLUMNS])


def most_improved_players_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return most_improved_players(_skill_rows(spark, data_dir, NAME_KEYS), k, stage_scores=True)


def clubs_by_expiring_contracts_job(spark: SparkSession, data_dir: str, k: int = 5, year: int = 2017) -> DataFrame:
    return clubs_by_expiring_contracts(snapshots(spark, data_dir), k, year)


def largest_clubs_job(spark: SparkSession, data_dir: str, k: int = 6, year: int = 2018) -> DataFrame:
    """Largest clubs of ``year``, reporting in the log whether all clubs are equal in size.

    The per-club counts (one row per club) are checkpointed once and serve both the report and
    the ranking, so the snapshot table is scanned once.
    """
    players = snapshots(spark, data_dir)
    largest_clubs(players, k, year)
    checkpoint_root(spark)
    counts = club_counts(players, year).checkpoint(eager=True)
    # At warning level, which is shown unless logging is set up otherwise.
    log.warning("the clubs of %s %s the same number of players", year, "all hold" if counts_all_equal(counts) else "do not all hold")
    return rank_clubs(counts, k)


def popular_positions_job(spark: SparkSession, data_dir: str, year: int | str = 2019) -> DataFrame:
    return popular_positions(snapshots(spark, data_dir), year)


def popular_nationality_job(spark: SparkSession, data_dir: str, year: int | str = 2020) -> DataFrame:
    return popular_nationality(snapshots(spark, data_dir), year)
