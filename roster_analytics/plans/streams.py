"""Batch wrappers that run each streaming job over a data folder to completion and read the result.

The table file is consumed as a stream (``availableNow``), with the output and checkpoint in a
fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.operators.updates import agreed_rows
from roster_analytics.sources.scratch import new_work_dir
from roster_analytics.sources.tables import SNAPSHOTS, UPDATES, snapshots
from roster_analytics.streaming import jobs
from roster_analytics.streaming.sinks import file_stream


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def stream_club_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, "stream-club-sizes")
    rows = file_stream(spark, data_dir, f"{SNAPSHOTS}.parquet")
    jobs.start_club_sizes(rows, output, checkpoint).awaitTermination()
    return jobs.club_sizes_table(spark, output)


def stream_latest_player_state(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, "stream-player-state")
    updates = file_stream(spark, data_dir, f"{UPDATES}.parquet")
    jobs.start_player_state(updates, output, checkpoint).awaitTermination()
    return jobs.player_state_table(spark, output)


def starting_clubs(players: DataFrame) -> DataFrame:
    """Club and contract end of every player and year whose rows agree in both."""
    fields = ["club", "contract_valid_until"]
    return agreed_rows(players.select("sofifa_id", "year", *fields).withColumn("club", clean_name(F.col("club"))), fields)[0]


def stream_club_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, "stream-standings")
    updates = file_stream(spark, data_dir, f"{UPDATES}.parquet")
    jobs.start_club_standings(updates, output, checkpoint).awaitTermination()
    return jobs.club_standings_table(starting_clubs(snapshots(spark, data_dir)), output)


def stream_update_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, "stream-hourly")
    late = os.path.join(os.path.dirname(output), "late")
    updates = file_stream(spark, data_dir, f"{UPDATES}.parquet")
    counts, late_rows = jobs.start_hourly_counts(updates, output, late, checkpoint)
    counts.awaitTermination()
    late_rows.awaitTermination()
    return jobs.hourly_counts_table(spark, output)


def stream_prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, "stream-ratings")
    rows = file_stream(spark, data_dir, f"{SNAPSHOTS}.parquet")
    jobs.start_prepare_ratings(rows, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)
