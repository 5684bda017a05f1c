"""What the jobs store: curated and quarantined rows, kept columns, the report from the published table."""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import functions as F

from roster_analytics.operators.rows import distinct_rows, key_conflicts, row_digest
from roster_analytics.plans import players, quality, questions
from roster_analytics.sources.snapshot_files import write_snapshot_csv
from roster_analytics.sources.tables import snapshots
from tests.compare import assert_same_rows


def test_valid_rows_are_prepared_and_invalid_ones_set_aside(spark, odd_dir):
    folder = os.path.join(tempfile.mkdtemp(), "split")
    flags = quality.quarantine_invalid_rows(spark, odd_dir, folder)
    valid = flags.where("is_valid").count()
    assert flags.count() == snapshots(spark, odd_dir).count() > valid
    assert spark.read.parquet(os.path.join(folder, "prepared")).count() == valid
    quarantined = spark.read.parquet(os.path.join(folder, "flagged")).where("not is_valid")
    assert quarantined.where(F.size("failed_rules") == 0).isEmpty()


def test_equal_club_sizes_are_reported(spark, caplog):
    folder = tempfile.mkdtemp()
    rows = [(2018, club, f"{club} {n}") for club in "ABCDE" for n in range(2)]
    for name, more, said in [("even", [], "all hold"), ("uneven", [(2018, "A", "A 9")], "do not all hold")]:
        spark.createDataFrame(rows + more, "year int, club string, long_name string").write.parquet(
            os.path.join(folder, name, "player_snapshots.parquet"))
        caplog.clear()
        with caplog.at_level(logging.WARNING):
            assert questions.largest_clubs_job(spark, os.path.join(folder, name)).count() == 5
        assert f"clubs of 2018 {said} the same" in caplog.text


def test_whole_rows_are_told_apart_by_every_column(spark):
    rows = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (1, "a", None), (2, "x", "y"), (2, "x", "y"), (3, "", None), (3, None, "")],
        "key int, left string, right string")
    assert sorted(r.key for r in distinct_rows(rows, ["key"], ["key"]).collect()) == [1, 1, 2, 3, 3]
    assert sorted(tuple(r) for r in key_conflicts(rows, ["key"]).collect()) == [(1, 3, 2), (3, 2, 2)]


def test_rows_a_microsecond_apart_differ(spark):
    rows = spark.sql("select timestamp'2020-01-01 00:00:00.000001' at union all select timestamp'2020-01-01 00:00:00.000002' union all select null union all select null")
    assert rows.select(row_digest(rows)).distinct().count() == 3


def test_stored_totals_pair_years_without_a_shuffle(spark, small_dir):
    players.store_skill_totals(spark, small_dir, "roster_test.totals", buckets=3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for years too large to broadcast
    try:
        for years in [(2015, 2020), (2018, 2019)]:
            found = players.stored_snapshot_delta(spark, *years, "roster_test.totals")
            assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
            assert_same_rows(found.collect(), [tuple(r) for r in players.snapshot_delta_job(spark, small_dir, *years).collect()])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    from roster_analytics.sources.snapshot_files import read_snapshot_csv

    path = str(tmp_path / "players")
    write_snapshot_csv(spark.range(5).selectExpr("id", "'two\nlines' AS text").coalesce(1), path, rows_a_file=2)
    assert len(list((tmp_path / "players").glob("*.csv"))) == 3
    assert sorted(map(tuple, read_snapshot_csv(spark, path, multi_line=True).collect())) == [(str(i), "two\nlines") for i in range(5)]
