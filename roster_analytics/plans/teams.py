"""The strongest national teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.ratings import in_range, resolve_rating
from roster_analytics.operators.assignment import best_teams
from roster_analytics.operators.partitioning import spread
from roster_analytics.sources.tables import snapshots

GOALKEEPER = "gk"
FIELD_SLOTS = ["rb", "rcb", "lcb", "lb", "rcm", "cm", "lcm", "rw", "st", "lw"]


def slot_ratings(players: DataFrame) -> DataFrame:
    """(year, nationality, sofifa_id, slot, rating): how well each player would do in each slot of a national team.

    In the field it is the player's best valid rating for that position, in goal the overall rating of goalkeepers.
    """
    columns = ["year", "nationality", "sofifa_id", "overall", "player_positions", *FIELD_SLOTS]
    in_goal = F.array_contains(F.transform(F.split("player_positions", ","), F.trim), "GK")
    best = spread(players.select(*columns)).groupBy("year", "nationality", "sofifa_id").agg(
        F.max(F.when(in_goal, F.col("overall"))).alias(GOALKEEPER), *(F.max(in_range(resolve_rating(F.col(c)))).alias(c) for c in FIELD_SLOTS))
    cells = F.array(*(F.struct(F.lit(c).alias("slot"), F.col(c).alias("rating")) for c in [GOALKEEPER, *FIELD_SLOTS]))
    return best.select("year", "nationality", "sofifa_id", F.inline(cells)).where("rating is not null")


def best_national_elevens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year and country, eleven different players in eleven slots with the largest sum of ratings."""
    return best_teams(slot_ratings(snapshots(spark, data_dir)), ["year", "nationality"], "sofifa_id", [GOALKEEPER, *FIELD_SLOTS])
