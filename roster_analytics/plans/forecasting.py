"""How ratings develop from one snapshot year to the next, learnt from the past and carried forward."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.operators.models import least_squares
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import snapshots

AGE_BENDS = [20, 23, 26, 29, 32, 35]  # ages at which the yearly change may bend


def rating_steps(players: DataFrame) -> DataFrame:
    """One row per player and year: what was known then, and ``change``, by which overall differs in the next year (NULL if not known)."""
    yearly = players.groupBy("sofifa_id", "year").agg(*(F.max(c).alias(c) for c in ("overall", "potential", "age")))
    career = Window.partitionBy("sofifa_id").orderBy("year")
    last = F.when(F.lag("year").over(career) == F.col("year") - 1, F.col("overall") - F.lag("overall").over(career))
    change = F.when(F.lead("year").over(career) == F.col("year") + 1, F.lead("overall").over(career) - F.col("overall"))
    bends = {f"age_over_{age}": F.greatest(F.col("age") - age, F.lit(0)) for age in AGE_BENDS}
    return yearly.withColumns({
        "change": change, "last_change": F.coalesce(last, F.lit(0)), "seen_before": last.isNotNull().cast("int"),
        "room": F.col("potential") - F.col("overall"), **bends})


FEATURES = ["age", "overall", "room", "last_change", "seen_before", *(f"age_over_{age}" for age in AGE_BENDS)]


def forecast_year(steps: DataFrame, target_year: int) -> DataFrame:
    """Forecast for ``target_year`` of every player with a row in the year before.

    The model is fitted to the changes up to that year before, so nothing of the target year or later is used.
    Without any such change the forecast is that ratings stay.
    """
    past = steps.where((F.col("year") < target_year - 1) & F.col("change").isNotNull())
    weights = dict(least_squares(past, "change", FEATURES)) if not past.isEmpty() else {}
    terms: list[Column] = [F.lit(w) * (F.lit(1) if name == "intercept" else F.col(name)) for name, w in weights.items()]
    expected = F.col("overall") + F.coalesce(reduce(Column.__add__, terms, F.lit(0.0)), F.lit(0.0))
    return steps.where(F.col("year") == target_year - 1).select(
        F.lit(target_year).alias("target_year"), "sofifa_id", F.col("overall").alias("current_overall"),
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), expected)).alias("predicted_overall"))


def overall_forecast(spark: SparkSession, data_dir: str, target_years: Sequence[int] = (2020, 2021)) -> DataFrame:
    """Forecast of every player's overall rating: for 2020, where it can be checked, and for 2021."""
    steps = stored(rating_steps(snapshots(spark, data_dir)), "rating-steps")
    return reduce(DataFrame.union, (forecast_year(steps, year) for year in target_years))
