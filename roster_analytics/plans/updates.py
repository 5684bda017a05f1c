"""Jobs over the in-season update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.operators.updates import agreed_rows, dedupe_updates, field_writes, latest_state, state_versions
from roster_analytics.sources.scratch import new_work_dir
from roster_analytics.sources.tables import snapshots, updates

LATE_AFTER_SECONDS = 24 * 3600


def delay_micros():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("updated_at"))


def dedupe_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_updates(updates(spark, data_dir))


def late_updates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dedupe_updates(updates(spark, data_dir))
    delay = delay_micros()
    return rows.groupBy("year", "change_type").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count_if(delay > LATE_AFTER_SECONDS * 1_000_000).alias("n_late"),
        F.count_if(delay < 0).alias("n_early"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def latest_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_state(field_writes(dedupe_updates(updates(spark, data_dir))))


def player_state_history(spark: SparkSession, data_dir: str, conflicts_dir: str | None = None) -> DataFrame:
    """Every version of each player's record in a season, with the time it held.

    Players whose snapshot rows of a year contradict each other have no certain start; their keys are written to
    ``conflicts_dir``, which must not exist yet, instead.
    """
    agreed, conflicts = agreed_rows(snapshots(spark, data_dir))
    conflicts.write.parquet(conflicts_dir or new_work_dir(spark, "conflicting-snapshots"))
    return state_versions(agreed, dedupe_updates(updates(spark, data_dir)))


def squad_value_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, market value and wages of every club on the first of each month from October to July of a season.

    Players whose snapshot rows of a year disagree in club, value or wage are left out.
    """
    fields = ["club", "value_eur", "wage_eur"]
    named = lambda rows: rows.withColumn("club", clean_name(F.col("club")))
    agreed, _ = agreed_rows(named(snapshots(spark, data_dir).select("sofifa_id", "year", *fields)), fields)
    changes = named(dedupe_updates(updates(spark, data_dir).select("update_id", "sofifa_id", "year", "change_type", "updated_at", *fields)))
    held = state_versions(agreed, changes, fields).where(F.col("club").isNotNull())
    months = F.sequence(F.make_date(F.col("year") - 1, F.lit(10), F.lit(1)), F.make_date("year", F.lit(7), F.lit(1)), F.expr("interval 1 month"))
    days = held.withColumn("month_start", F.explode(months))
    # An update at midnight itself counts from the next month on. Times are compared in UTC in any session.
    midnight = F.unix_date("month_start").cast("long") * 86_400_000_000
    since, until = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    then = days.where((since.isNull() | (since < midnight)) & (until.isNull() | (until >= midnight)))
    return then.groupBy("year", "month_start", "club").agg(
        F.count("*").alias("n_players"), F.sum(F.col("value_eur").cast("bigint")).alias("total_value"), F.sum(F.col("wage_eur").cast("bigint")).alias("total_wage"))


def incoming_players_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dedupe_updates(updates(spark, data_dir)).where(
        F.col("change_type").isin("transfer", "loan") & F.col("club").isNotNull()
    )
    return rows.groupBy("year", "club").agg(
        F.count_distinct(F.when(F.col("change_type") == "transfer", F.col("sofifa_id"))).alias("n_transfers"),
        F.count_distinct(F.when(F.col("change_type") == "loan", F.col("sofifa_id"))).alias("n_loans"),
        F.count_distinct("sofifa_id").alias("n_players"),
    )


def value_movers_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dedupe_updates(updates(spark, data_dir)).where(F.col("value_eur").isNotNull())
    order = F.struct(F.col("updated_at"), F.col("update_id"))
    moved = rows.groupBy("sofifa_id", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("value_eur", order).alias("first_value"),
        F.max_by("value_eur", order).alias("last_value"),
    ).where(F.col("n") >= 2)
    return moved.select("sofifa_id", "year", "first_value", "last_value",
                        (F.col("last_value").cast("bigint") - F.col("first_value")).alias("change"))


def orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dedupe_updates(updates(spark, data_dir))
    keys = snapshots(spark, data_dir).select("sofifa_id", "year")
    return rows.join(keys, ["sofifa_id", "year"], "left_anti").select(
        "update_id", "sofifa_id", "year", "change_type", "updated_at")


