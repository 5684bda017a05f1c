"""Players most similar to each other by their six summary skill scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.operators.neighbours import nearest_neighbours
from roster_analytics.schema import SUMMARY_COLUMNS
from roster_analytics.sources.tables import snapshots


def skill_vectors(raw: DataFrame, year: int = 2020) -> DataFrame:
    """(sofifa_id, vec): per player of ``year``, the largest value of each summary score over its
    rows; players with a missing score are left out."""
    per = raw.where(F.col("year") == year).groupBy("sofifa_id").agg(*[F.max(c).alias(c) for c in SUMMARY_COLUMNS])
    complete = per.dropna(subset=SUMMARY_COLUMNS)
    return complete.select("sofifa_id", F.array(*[F.col(c).cast("double") for c in SUMMARY_COLUMNS]).alias("vec"))


def _neighbours(spark: SparkSession, data_dir: str, exact: bool, k: int, year: int) -> DataFrame:
    vectors = skill_vectors(snapshots(spark, data_dir), year)
    found = nearest_neighbours(vectors, k, "sofifa_id", "vec", dims=len(SUMMARY_COLUMNS), exact=exact)
    return found.select(F.col("id").alias("sofifa_id"), "rank", "neighbor_id", "distance")


def similar_players(spark: SparkSession, data_dir: str, k: int = 5, year: int = 2020) -> DataFrame:
    """For every complete player of ``year``, the ``k`` nearest other players (exact)."""
    return _neighbours(spark, data_dir, True, k, year)


def approx_similar_players(spark: SparkSession, data_dir: str, k: int = 5, year: int = 2020) -> DataFrame:
    """As ``similar_players`` but searching only half as far from a player's own part of the skill space,
    trading a few missed neighbours for a shorter search."""
    return _neighbours(spark, data_dir, False, k, year)
