"""Streaming jobs stopped and restarted part-way, and the catalog table written twice."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roster_analytics.operators.updates import dedupe_updates, field_writes, latest_state
from roster_analytics.plans import clubs, streams
from roster_analytics.plans.reference_sql import reference_queries
from roster_analytics.sources.tables import snapshots, updates
from roster_analytics.streaming import jobs
from roster_analytics.streaming.sinks import file_stream
from tests.compare import assert_same_rows, duck_rows


def split_into_files(df, folder, parts=3, order=None):
    """Write ``df`` as ``parts`` parquet files in ``folder``, in ``order`` when given."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*(order or df.columns[:2]))))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        os.replace(os.path.join(folder, f"part{i}"), os.path.join(folder, f"batch{i}"))


def batch_files(folder):
    """The single data file of each batch folder, in batch order."""
    files = []
    for name in sorted(os.listdir(folder)):
        sub = os.path.join(folder, name)
        if name.startswith("batch"):
            files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    return files


def run_with_restart(spark, folder, start, output, checkpoint):
    """Run the stream over the first file, stop, then deliver the rest and run it again."""
    src = os.path.join(folder, "arrivals")
    os.makedirs(src)
    files = batch_files(folder)
    os.replace(files[0], os.path.join(src, "b0.parquet"))
    start(file_stream(spark, src, max_files_per_trigger=1), output, checkpoint).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.replace(f, os.path.join(src, f"b{i}.parquet"))
    start(file_stream(spark, src, max_files_per_trigger=1), output, checkpoint).awaitTermination()
    start(file_stream(spark, src, max_files_per_trigger=1), output, checkpoint).awaitTermination()


def test_stream_player_state_survives_restart(spark, small_dir):
    folder = tempfile.mkdtemp()
    feed = updates(spark, small_dir)
    # made-up redeliveries: a third of the feed is delivered a second time, in a later batch
    replay = feed.union(feed.where(F.col("update_id") % 3 == 0))
    split_into_files(replay, folder, parts=3, order=["received_at", "update_id"])
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    run_with_restart(spark, folder, jobs.start_player_state, out, ck)
    expected = latest_state(field_writes(dedupe_updates(feed))).collect()
    assert_same_rows(jobs.player_state_table(spark, out).collect(), [tuple(r) for r in expected])


def test_stream_player_state_with_bounded_dedupe_state(spark, small_dir):
    folder = tempfile.mkdtemp()
    feed = updates(spark, small_dir)
    # made-up redeliveries: a third of the feed is delivered a second time, in a later batch
    replay = feed.union(feed.where(F.col("update_id") % 3 == 0))
    split_into_files(replay, folder, parts=3, order=["received_at", "update_id"])
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")

    def start(rows, output, checkpoint):
        return jobs.start_player_state(rows, output, checkpoint, redelivery_horizon="30 days")

    run_with_restart(spark, folder, start, out, ck)
    expected = latest_state(field_writes(dedupe_updates(feed))).collect()
    assert_same_rows(jobs.player_state_table(spark, out).collect(), [tuple(r) for r in expected])


def test_stream_club_sizes_resume_without_double_count(spark, small_dir):
    folder = tempfile.mkdtemp()
    rows = snapshots(spark, small_dir)
    split_into_files(rows, folder, parts=3, order=["year", "sofifa_id"])
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    run_with_restart(spark, folder, jobs.start_club_sizes, out, ck)
    expected = clubs.club_sizes(rows).collect()
    assert_same_rows(jobs.club_sizes_table(spark, out).collect(), [tuple(r) for r in expected])


def test_stream_club_standings_survive_restart(spark, small_dir):
    folder = tempfile.mkdtemp()
    feed = updates(spark, small_dir)
    # made-up redeliveries, and an arrival order that has nothing to do with the order of events
    split_into_files(feed.union(feed.where(F.col("update_id") % 3 == 0)), folder, parts=3, order=[F.hash("update_id", "received_at")])
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    run_with_restart(spark, folder, jobs.start_club_standings, out, ck)
    standings = jobs.club_standings_table(streams.starting_clubs(snapshots(spark, small_dir)), out)
    assert_same_rows(standings.collect(), duck_rows(small_dir, reference_queries()["stream_club_standings"]))


def test_stream_prepare_ratings_exactly_once(spark, small_dir):
    folder = tempfile.mkdtemp()
    rows = snapshots(spark, small_dir)
    split_into_files(rows, folder, parts=2, order=["year", "sofifa_id"])
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    run_with_restart(spark, folder, jobs.start_prepare_ratings, out, ck)
    assert spark.read.parquet(out).count() == rows.count() * 60


def test_hourly_counts_take_files_in_any_order(spark):
    # made-up updates, one of them without a time of arrival
    folder = tempfile.mkdtemp()
    for k, day in enumerate(["2020-03-09", "2020-03-01", "2020-03-05", "2020-01-01"]):
        row = spark.sql(f"select {k}L update_id, 'rating' change_type, timestamp'{day} 10:05:00' updated_at, if({k} = 2, null, timestamp'{day} 10:06:00') received_at")
        row.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed.parquet"))
    stream = file_stream(spark, folder, "feed.parquet", max_files_per_trigger=1)  # a table stored as a folder of part files
    for query in jobs.start_hourly_counts(stream, os.path.join(folder, "out"), os.path.join(folder, "late"), os.path.join(folder, "ck")):
        query.awaitTermination()
    assert [r.n_updates for r in jobs.hourly_counts_table(spark, os.path.join(folder, "out")).collect()] == [1] * 4


def test_dates_are_parsed_before_a_row_becomes_many(spark, small_dir):
    from roster_analytics.streaming.jobs import prepared_rating_cells

    plan = prepared_rating_cells(spark.read.parquet(f"{small_dir}/player_snapshots.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("[0-9]{4}-")
