"""Learned models over snapshot rows: a linear fit of overall rating, market value regression,
club position classification and playing-style clusters."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.operators import cleaning
from roster_analytics.operators import models
from roster_analytics.operators.estimation import estimate_from_others
from roster_analytics.operators.partitioning import spread
from roster_analytics.schema import DETAIL_COLUMNS, POSITION_COLUMNS, SUMMARY_COLUMNS, UNFILLED_COLUMNS
from roster_analytics.sources.scratch import new_work_dir, stored
from roster_analytics.sources.tables import snapshots

log = logging.getLogger(__name__)

# Filled detail ratings: never NULL after preparation, so usable as model inputs on every row.
FILLED_DETAIL = [c for c in DETAIL_COLUMNS if c not in UNFILLED_COLUMNS]
VALUE_FEATURES = ["age", "overall", "potential", "international_reputation", "weak_foot", "skill_moves",
                  *SUMMARY_COLUMNS, *FILLED_DETAIL]
POSITION_FEATURES = [*SUMMARY_COLUMNS, *FILLED_DETAIL, *POSITION_COLUMNS]
STYLE_FEATURES = [*SUMMARY_COLUMNS, *FILLED_DETAIL]
# What is known of a player beside the detail ratings, from which these are estimated.
TRAITS = ["age", "overall", "potential", "height_cm", "weight_kg", "international_reputation", "weak_foot", "skill_moves", *SUMMARY_COLUMNS]
SQUAD_ROLES = ["SUB", "RES"]  # on the bench: says nothing about the position that the skills fit


def split_players(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """About 80% of the players for training and the others for testing; no player is in both."""
    held_out = F.pmod(F.xxhash64("sofifa_id"), F.lit(5)) == 0
    return rows.where(~held_out), rows.where(held_out)


def _prepared(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of the curated rows, kept on disk, since training reads them many times.

    They stay in the order and the partitions in which they were made, on which seeded training depends.
    """
    return cleaning.prepare_players(snapshots(spark, data_dir), columns=columns).persist(StorageLevel.DISK_ONLY)


def overall_from_summary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = models.least_squares(snapshots(spark, data_dir), "overall", SUMMARY_COLUMNS)
    return spark.createDataFrame(terms, "term string, coefficient double")


def player_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 80% of the players, log held-out quality, and predict every snapshot row."""
    rows = _prepared(spark, data_dir, ["sofifa_id", "year", "long_name", "value_eur", *VALUE_FEATURES])
    train, test = split_players(rows.where(F.col("value_eur").isNotNull()))
    model = models.value_model(train, VALUE_FEATURES)
    log.info("value model held-out quality: %s", models.value_model_quality(model, test))
    return models.predict_value(model, rows).select("sofifa_id", "year", "long_name", "value_eur", "predicted_value_eur")


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from players with a position on the field, and give every row the position that fits its skills."""
    rows = _prepared(spark, data_dir, ["sofifa_id", "year", "long_name", "team_position", *POSITION_FEATURES])
    train, test = split_players(rows.where(F.col("team_position").isNotNull() & ~F.col("team_position").isin(SQUAD_ROLES)))
    model = models.position_model(train, POSITION_FEATURES)
    log.info("position classifier held-out accuracy: %.3f", models.position_accuracy(model, test))
    return models.predict_position(model, rows).select("sofifa_id", "year", "long_name", "team_position",
                                                      "predicted_position")


def player_style_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    rows = _prepared(spark, data_dir, ["sofifa_id", "year", "long_name", *STYLE_FEATURES])
    return models.style_clusters(rows, STYLE_FEATURES, k).select("sofifa_id", "year", "long_name", F.col("cluster").cast("int"))


def skill_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of summary skill scores (first listed before second),
    over the rows where both are present; NULL with fewer than two such rows or a constant column."""
    pairs = [(a, b) for i, a in enumerate(SUMMARY_COLUMNS) for b in SUMMARY_COLUMNS[i + 1:]]
    raw = snapshots(spark, data_dir)
    wide = raw.agg(*[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs])
    cells = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("corr"))
                      for a, b in pairs])
    long = wide.select(F.inline(cells))
    return long.select("col_a", "col_b", F.when(~F.isnan("corr"), F.col("corr")).alias("corr"))


def estimate_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every detail rating of every row beside an estimate made without that player's own values of the column.

    The ratings with their gaps filled by the estimates are written to ``out_dir``, which must not exist yet.
    """
    raw = spread(snapshots(spark, data_dir).select("sofifa_id", "year", "player_positions", *TRAITS, *DETAIL_COLUMNS))
    rows = cleaning.resolve_in_range(raw, DETAIL_COLUMNS).select(
        "sofifa_id", "year", F.coalesce(F.col("player_positions").rlike(r"\bGK\b"), F.lit(False)).cast("int").alias("group"),
        F.array(*DETAIL_COLUMNS, *TRAITS).alias("values"))
    found = stored(estimate_from_others(stored(rows, "known-ratings"), "sofifa_id"), "estimated-ratings")
    filled = [F.coalesce(F.col("values")[i].cast("double"), F.col("estimates")[i]).alias(c) for i, c in enumerate(DETAIL_COLUMNS)]
    found.select("sofifa_id", "year", *filled).write.parquet(out_dir or new_work_dir(spark, "filled-ratings"))
    cells = F.array(*(F.struct(F.lit(c).alias("rating_column"), F.col("values")[i].alias("rating"), F.col("estimates")[i].alias("estimate"))
                      for i, c in enumerate(DETAIL_COLUMNS)))
    return found.select("sofifa_id", "year", F.inline(cells))
