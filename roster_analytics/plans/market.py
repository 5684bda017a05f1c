"""Whom to sign: bargains that nothing beats, and replacements for players whose contracts end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.operators.dominance import unbeaten
from roster_analytics.operators.ranking import top_k_per_group
from roster_analytics.operators.updates import agreed_rows
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import snapshots


def position_list(positions: Column) -> Column:
    """The entries of a comma-separated list, without white space around them."""
    return F.transform(F.split(positions, ","), clean_name)


def unbeaten_bargains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players worth a look: nobody of their year and position is as good and promising for as little money."""
    columns = ["sofifa_id", "overall", "potential", "value_eur", "wage_eur"]
    priced = snapshots(spark, data_dir).where("value_eur > 0 and wage_eur > 0").select(
        "year", position_list(F.col("player_positions"))[0].alias("position"), *columns)
    found = unbeaten(priced, ["year", "position"], ("overall", "potential"), ("value_eur", "wage_eur"))
    return found.select("year", "position", *columns).distinct()


def cheapest_replacements(leaving: DataFrame, k: int) -> DataFrame:
    """For each of the ``leaving`` players, the ``k`` cheapest others of another club who are as good and share a position.

    ``leaving`` has one row per player: sofifa_id, club, overall, wage_eur and positions (an array). Only the ``k``
    cheapest of each club, and of these the first 2 k, can matter to anyone of the same position and rating. So
    players meet a short list for their position and rating, not all players.
    """
    order = [F.col("wage").asc(), F.col("rating").desc(), F.col("candidate_id").asc()]
    listed = leaving.withColumn("position", F.explode(F.array_distinct("positions")))
    offered = listed.select("position", F.col("club").alias("candidate_club"), F.col("sofifa_id").alias("candidate_id"), F.col("overall").alias("rating"), F.col("wage_eur").alias("wage"))

    def shortened(candidates: DataFrame, cell: list[str]) -> DataFrame:
        of_club = top_k_per_group(candidates, [*cell, "candidate_club"], order, k, "_place").drop("_place")
        return top_k_per_group(of_club, cell, order, 2 * k, "_place").drop("_place")

    by_rating = shortened(offered, ["position", "rating"])
    asked = listed.select("position", "overall").distinct()
    lists = stored(shortened(asked.join(by_rating, "position").where("rating >= overall"), ["position", "overall"]), "replacement-lists")
    met = listed.join(lists, ["position", "overall"]).where("club <> candidate_club")
    met = met.select("sofifa_id", "club", "candidate_id", "rating", "wage").distinct()
    return top_k_per_group(met, ["sofifa_id"], order, k).select(
        "sofifa_id", "club", "rank", "candidate_id", F.col("rating").alias("candidate_overall"), F.col("wage").alias("candidate_wage"))


def replacement_shortlist(spark: SparkSession, data_dir: str, year: int = 2020, contract_year: int = 2021, k: int = 3) -> DataFrame:
    """The ``k`` cheapest replacements for every player whose contract ends in ``contract_year``, among those whose contracts end too.

    Players whose rows of ``year`` contradict each other are left out.
    """
    fields = ["club", "overall", "wage_eur", "player_positions", "contract_valid_until"]
    rows = snapshots(spark, data_dir).where(F.col("year") == year).select("sofifa_id", "year", *fields)
    agreed, _ = agreed_rows(rows.withColumn("club", clean_name(F.col("club"))), fields)
    leaving = agreed.where((F.col("contract_valid_until") == contract_year) & F.col("club").isNotNull())
    return cheapest_replacements(leaving.withColumn("positions", position_list(F.col("player_positions"))), k)
