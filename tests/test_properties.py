"""Properties that must hold whatever the input order, partitioning or duplication."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from roster_analytics.operators import cleaning
from roster_analytics.operators.counting import distinct_count_by
from roster_analytics.plans import questions as q
from roster_analytics.schema import IMPUTED_COLUMNS
from roster_analytics.sources.tables import snapshots, updates
from roster_analytics.streaming import jobs
from roster_analytics.streaming.sinks import file_stream
from tests.compare import normalise


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_top_k_is_prefix_of_top_k_plus_one(spark, small_dir):
    raw = snapshots(spark, small_dir)
    for k in (5, 6, 7):
        shorter = [tuple(r) for r in q.largest_clubs(raw, k, 2018).orderBy("rank").collect()]
        longer = [tuple(r) for r in q.largest_clubs(raw, k + 1, 2018).orderBy("rank").collect()]
        assert longer[: len(shorter)] == shorter


def test_repeated_rows_leave_distinct_counts_unchanged(spark, small_dir):
    raw = snapshots(spark, small_dir)
    once = distinct_count_by(raw, ["year", "club"])
    twice = distinct_count_by(raw.unionByName(raw), ["year", "club"])
    assert rows(once) == rows(twice)


def test_partitioning_does_not_change_answers(spark, small_dir):
    raw = snapshots(spark, small_dir)
    one = raw.coalesce(1)
    many = raw.repartition(7, "club")
    for build in (lambda df: q.largest_clubs(df, 6, 2018), lambda df: q.popular_positions(df, 2019),
                  lambda df: q.popular_nationality(df, "all")):
        assert rows(build(one)) == rows(build(many))


def test_filling_never_changes_present_values(spark, small_dir):
    cleaned = cleaning.clean_ratings(snapshots(spark, small_dir)).select("sofifa_id", "year", *IMPUTED_COLUMNS)
    keyed = cleaned.withColumn("_i", F.monotonically_increasing_id())
    both = keyed.join(cleaning.impute_mean(keyed, IMPUTED_COLUMNS).select(
        "_i", *[F.col(c).alias("f_" + c) for c in IMPUTED_COLUMNS]), "_i")
    changed = both.where(" OR ".join(f"({c} IS NOT NULL AND {c} <> f_{c})" for c in IMPUTED_COLUMNS)).count()
    assert changed == 0
    assert both.count() == cleaned.count()


def test_late_updates_go_to_side_table(spark, small_dir):
    folder = tempfile.mkdtemp()
    feed = updates(spark, small_dir)
    feed.coalesce(1).write.parquet(os.path.join(folder, "in"))
    out, late, ck = (os.path.join(folder, n) for n in ("out", "late", "ck"))
    counts, side = jobs.start_hourly_counts(file_stream(spark, os.path.join(folder, "in")), out, late, ck)
    counts.awaitTermination()
    side.awaitTermination()
    expected_late = feed.where((F.unix_micros("received_at") - F.unix_micros("updated_at")) > 86_400_000_000).count()
    assert spark.read.parquet(late).count() == expected_late
    counted = jobs.hourly_counts_table(spark, out).agg(F.sum("n_updates")).first()[0]
    on_time = feed.where(~((F.unix_micros("received_at") - F.unix_micros("updated_at")) > 86_400_000_000))
    assert counted == on_time.select("update_id").distinct().count()
