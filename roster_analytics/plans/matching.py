"""Matching of outside lists of players to the snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.fuzzy import close_names


def letters(name: Column) -> Column:
    """The ASCII letters of ``name`` in lower case."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z]", ""))


def match_players(records: DataFrame, players: DataFrame, edits: int = 2) -> DataFrame:
    """For every record of an outside list, how many players it may mean, and the nearest of them.

    ``records`` has record_id, name, country and born, the beginning of the date of birth as text. A player matches if the
    country is the same, the date of birth begins that way and the letters of the names differ in at most ``edits``
    places. Among the nearest the smallest sofifa_id is taken. Records without a match have 0 matches and NULLs.
    """
    sizes = [r[0] for r in records.where("born is not null").select(F.length("born")).distinct().collect()]  # nearly always 4 alone
    beginnings = F.array_distinct(F.array(*(F.substring("dob", 1, n) for n in sizes))) if sizes else F.array().cast("array<string>")
    asked = records.select("record_id", "country", "born", letters(F.col("name")).alias("_asked"))
    held = players.select("sofifa_id", F.col("nationality").alias("country"), F.explode(beginnings).alias("born"), letters(F.col("long_name")).alias("_held")).distinct()
    found = close_names(asked, held, ["country", "born"], "_asked", "_held", edits).groupBy("record_id").agg(
        F.count_distinct("sofifa_id").alias("n_matches"), F.min(F.struct("distance", "sofifa_id")).alias("_best"))
    return records.join(found, "record_id", "left").select(
        "record_id", "name", F.coalesce("n_matches", F.lit(0).cast("bigint")).alias("n_matches"), F.col("_best.sofifa_id").alias("sofifa_id"), F.col("_best.distance").alias("distance"))
