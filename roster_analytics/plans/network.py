"""The network of clubs linked by player moves between consecutive snapshot years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.operators.graph import connected_components, pagerank
from roster_analytics.sources.tables import snapshots


def club_moves(raw: DataFrame) -> DataFrame:
    """(src, dst, weight): moves between different clubs in consecutive years, counted per pair.

    A player-year counts only when all its rows name one non-NULL club (surrounding white space
    removed).
    """
    club = clean_name(F.col("club"))
    per = raw.groupBy("sofifa_id", "year").agg(
        F.max(club).alias("club"),
        F.count_distinct(club).alias("n_clubs"),
        F.count_if(F.col("club").isNull()).alias("n_null"),
    )
    known = per.where((F.col("n_clubs") == 1) & (F.col("n_null") == 0)).select("sofifa_id", "year", "club")
    following = known.select("sofifa_id", (F.col("year") - 1).alias("year"), F.col("club").alias("dst"))
    moves = known.join(following, ["sofifa_id", "year"]).where(F.col("club") != F.col("dst"))
    return moves.groupBy(F.col("club").alias("src"), "dst").agg(F.count(F.lit(1)).alias("weight"))


def club_transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = pagerank(club_moves(snapshots(spark, data_dir)))
    return ranks.select(F.col("node").alias("club"), "score")


def club_transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = connected_components(club_moves(snapshots(spark, data_dir)))
    return groups.select(F.col("node").alias("club"), "component")
