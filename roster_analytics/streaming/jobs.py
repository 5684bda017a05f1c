"""Streaming jobs over arriving snapshot rows and roster updates.

Each ``start_*`` function starts a query from a source folder with its checkpoint folder and
returns the ``StreamingQuery``; stopping and starting it again with the same folders resumes
from the last committed micro-batch. ``*_table`` functions read the current result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roster_analytics.functions.dates import parse_date
from roster_analytics.functions.names import clean_name
from roster_analytics.operators.cleaning import resolve_in_range
from roster_analytics.operators.updates import KEYS, apply_writes, field_writes, latest_state
from roster_analytics.schema import DATE_COLUMNS, RATING_COLUMNS
from roster_analytics.streaming.sinks import UpsertLog

LATE_AFTER_SECONDS = 24 * 3600


def _start(df: DataFrame, checkpoint: str, sink, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ club sizes


def club_sizes_updates(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL names per (year, club) as a streaming aggregation (update mode).

    Names are deduplicated per group by the state store; the count then counts each once.
    """
    distinct = rows.select("year", "club", "long_name").dropDuplicates(["year", "club", "long_name"])
    return distinct.groupBy("year", "club").agg(F.count("long_name").alias("n_players"))


def start_club_sizes(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    log = UpsertLog(output, ["year", "club"])
    return _start(club_sizes_updates(rows), checkpoint, log.write_batch, "update", available_now)


def club_sizes_table(spark: SparkSession, output: str) -> DataFrame:
    return UpsertLog(output, ["year", "club"]).read(spark).select("year", "club", "n_players")


# ------------------------------------------------------------------ latest player state


def player_state_updates(updates: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Per (player, year): latest write of every field, update count and last event time.

    Redeliveries are dropped by update_id before the aggregation, and each field keeps the write
    with the largest (updated_at, update_id), so a late update never overrides a newer one.
    Without ``redelivery_horizon`` every update_id ever seen stays in the state store. With it
    (for example ``"7 days"``), ids are forgotten once arrivals (``received_at``) have moved
    that far past them; a redelivery is an exact copy, so it carries the original arrival time and
    is discarded as too old if it comes after the horizon. This needs the feed in arrival order.
    """
    if redelivery_horizon is None:
        deduped = updates.dropDuplicates(["update_id"])
    else:
        deduped = updates.withWatermark("received_at", redelivery_horizon).dropDuplicatesWithinWatermark(["update_id"])
    return field_writes(deduped)


def start_player_state(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    log = UpsertLog(output, KEYS)
    return _start(player_state_updates(updates, redelivery_horizon), checkpoint, log.write_batch, "update",
                  available_now)


def player_state_table(spark: SparkSession, output: str) -> DataFrame:
    return latest_state(UpsertLog(output, KEYS).read(spark))


# ------------------------------------------------------------------ club standings

STANDING_FIELDS = ["club", "contract_valid_until"]


def start_club_standings(updates: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest club and contract that updates gave each player of a year.

    The state holds one row per updated player and no update ids: a redelivered or late update changes nothing that is newer.
    """
    named = updates.withColumn("club", clean_name(F.col("club")))
    writes = field_writes(named, STANDING_FIELDS).drop("n_updates", "last_updated_at")
    return _start(writes, checkpoint, UpsertLog(output, KEYS).write_batch, "update", available_now)


def club_standings_table(starts: DataFrame, output: str, contract_year: int = 2021) -> DataFrame:
    """Current players of every club, and how many contracts end in ``contract_year``; it can be read while the stream runs.

    ``starts`` has the club and contract with which each player of a year began. Updates of others count nowhere.
    """
    now = apply_writes(starts, UpsertLog(output, KEYS).read(starts.sparkSession), STANDING_FIELDS)
    return now.where(F.col("club").isNotNull()).groupBy("year", "club").agg(
        F.count("*").alias("n_players"), F.count_if(F.col("contract_valid_until") == contract_year).alias("n_expiring"))


# ------------------------------------------------------------------ hourly counts


def _delay_seconds() -> F.Column:
    return F.col("received_at").cast("double") - F.col("updated_at").cast("double")


def on_time_changes(updates: DataFrame) -> DataFrame:
    """Id, hour and type of every update not known to be late, with the day that its file belongs to."""
    hour = F.date_trunc("hour", "updated_at")
    return updates.where(~F.coalesce(_delay_seconds() > LATE_AFTER_SECONDS, F.lit(False))).select(
        "update_id", hour.alias("window_start"), "change_type", F.to_date(hour).alias("day"))


def start_hourly_counts(
    updates: DataFrame, output: str, late_output: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append on-time changes by day, and late rows to a side table (two queries, two checkpoints).

    Both keep no state, so files may arrive in any order and nothing is ever dropped as too old.
    """

    def append(rows: DataFrame, path: str, name: str, *partitions: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").outputMode("append").partitionBy(*partitions)
        writer = writer.option("checkpointLocation", os.path.join(checkpoint, name))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start(path)

    late = updates.where(_delay_seconds() > LATE_AFTER_SECONDS)
    return append(on_time_changes(updates), output, "counts", "day"), append(late, late_output, "late")


def hourly_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """Distinct on-time updates per hour and change type; redelivered ones count once."""
    return spark.read.parquet(output).groupBy("window_start", "change_type").agg(F.count_distinct("update_id").alias("n_updates"))


# ------------------------------------------------------------------ rating preparation


def prepared_rating_cells(rows: DataFrame) -> DataFrame:
    """Stateless: one row per input row and rating column, resolved and range-checked, with dates."""
    # Dates and ratings are read once per input row, before it becomes a row for each rating.
    dates = [parse_date(F.col(c)).alias(c) for c in DATE_COLUMNS]
    ready = resolve_in_range(rows.select("sofifa_id", "year", *dates, *RATING_COLUMNS))
    cells = F.array(*[F.struct(F.lit(c).alias("rating_column"), F.col(c).alias("rating")) for c in RATING_COLUMNS])
    return ready.select("sofifa_id", "year", *DATE_COLUMNS, F.inline(cells))


def start_prepare_ratings(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append prepared cells to a parquet table; the file sink's log makes it exactly-once."""
    writer = (prepared_rating_cells(rows).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)
