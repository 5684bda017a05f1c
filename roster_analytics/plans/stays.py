"""How long players stay at a club."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.sources.tables import snapshots


def club_stays(players: DataFrame) -> DataFrame:
    """(sofifa_id, club, years, ended): every stay that was seen to begin, with its length so far.

    A player's club in a year is known if all rows of that year agree, be it on none. A stay is a longest run of
    years at one club. It was seen to begin if the club of the year before is known, and has ended if that of the year after is.
    """
    club = clean_name(F.col("club"))
    yearly = players.select("sofifa_id", "year", club.alias("club")).groupBy("sofifa_id", "year").agg(
        F.min("club").alias("club"), F.max("club").alias("_last"), F.count("club").alias("_named"), F.count("*").alias("_rows"))
    known = yearly.where("_named = 0 or (_named = _rows and club = _last)").select("sofifa_id", "year", "club")
    career = Window.partitionBy("sofifa_id").orderBy("year")
    follows = F.coalesce(F.lag("year").over(career) == F.col("year") - 1, F.lit(False))
    marked = known.withColumns({
        "_begun": follows, "_left": F.coalesce(F.lead("year").over(career) == F.col("year") + 1, F.lit(False)),
        "_new": (~(follows & F.col("club").eqNullSafe(F.lag("club").over(career)))).cast("int")})
    runs = marked.withColumn("_run", F.sum("_new").over(career)).where("club is not null")
    stays = runs.groupBy("sofifa_id", "_run").agg(
        F.first("club").alias("club"), F.count("*").cast("int").alias("years"), F.min_by("_begun", "year").alias("_begun"), F.max_by("_left", "year").alias("ended"))
    return stays.where("_begun").select("sofifa_id", "club", "years", "ended")


def staying_shares(stays: DataFrame) -> DataFrame:
    """Per club and number of years, the share of signings still there after them (Kaplan-Meier).

    A stay whose end is not known counts for the years that it is known to have outlasted.
    """
    lasted = F.when(F.col("ended"), F.col("years")).otherwise(F.col("years") - 1)
    each = stays.where(lasted > 0).select("club", F.explode(F.sequence(F.lit(1), lasted)).alias("after"), (F.col("ended") & (F.col("after") == F.col("years"))).alias("left"))
    counts = each.groupBy("club", F.col("after").alias("years")).agg(F.count("*").alias("n_observed"), F.count_if("left").alias("n_left"))
    so_far = Window.partitionBy("club").orderBy("years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("share_staying", F.product(1 - F.col("n_left") / F.col("n_observed")).over(so_far))


def club_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each club's signings still there after each further year."""
    return staying_shares(club_stays(snapshots(spark, data_dir)))
