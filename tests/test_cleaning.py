"""Rating resolution, range checks, mean filling and date parsing on values built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roster_analytics.functions.ratings import in_range, resolve_rating
from roster_analytics.operators import cleaning

RATING_CASES = [
    ("70", 70, 70), ("70+2", 72, 72), ("70-3", 67, 67), ("70+10", 80, 71), ("70-12", 58, 69),
    ("98+2", 100, 100), ("3-3", 0, 0), ("99+5", None, None), ("3-7", None, None), ("70.9", 70, 70),
    ("70+", 70, 70), ("70+2-1", 72, 72), ("-5", None, None), ("n/a", None, None), ("", None, None),
    (" 71", None, None), ("68 +2", 68, 68), ("７０", None, None), ("+3", None, None),
    (None, None, None), ("61+12", 73, 62), ("99999999999", None, None),
]


def test_rating_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in RATING_CASES], "x string")
    got = df.select(in_range(resolve_rating(F.col("x"))).alias("full"),
                    in_range(resolve_rating(F.col("x"), modifier_digits=1)).alias("one")).collect()
    assert [(r.full, r.one) for r in got] == [(c[1], c[2]) for c in RATING_CASES]


def test_unchecked_ratings_keep_out_of_range_values(spark):
    df = spark.createDataFrame([("99+5",), ("3-7",)], "x string")
    assert [r[0] for r in df.select(resolve_rating(F.col("x"))).collect()] == [104, -4]


def test_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(0,), (100,), (-1,), (101,), (None,)], "x int")
    assert [r[0] for r in df.select(in_range(F.col("x"))).collect()] == [0, 100, None, None, None]


def test_dates(spark):
    cases = [("1987-06-24", dt.date(1987, 6, 24)), ("2019-02-30", None), ("1991-13-05", None),
             ("1989/04/12", None), ("unknown", None), ("0000-00-00", None), (None, None), ("1987-6-24", None)]
    df = spark.createDataFrame([(c[0], c[0]) for c in cases], "dob string, joined string")
    got = cleaning.parse_dates(df).collect()
    assert [r.dob for r in got] == [c[1] for c in cases]


def test_mean_truncates_and_is_global(spark):
    df = spark.createDataFrame([(2015, 1), (2015, 2), (2016, 2), (2016, None)], "year int, pace int")
    assert [r.pace for r in cleaning.impute_mean(df, ["pace"]).orderBy("year", "pace").collect()] == [1, 2, 1, 2]
    df2 = spark.createDataFrame([(2015, 10), (2015, None), (2016, 30)], "year int, pace int")
    filled = cleaning.impute_mean(df2, ["pace"]).where("year = 2015").orderBy("pace").collect()
    assert [r.pace for r in filled] == [10, 20]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, pace int")
    assert [r.pace for r in cleaning.impute_mean(df, ["pace"]).collect()] == [None, None]


def test_range_check_runs_before_mean(spark):
    df = spark.createDataFrame([(1, "50"), (2, "99+5"), (3, "70")], "sofifa_id int, ls string")
    prepared = cleaning.prepare_players(df, columns=["sofifa_id", "ls"]).orderBy("sofifa_id").collect()
    assert [r.ls for r in prepared] == [50, 60, 70]


def test_csv_drift_aligned_by_name(spark):
    from roster_analytics.sources.snapshot_files import stack_snapshots

    a = spark.createDataFrame([(1, "70")], "sofifa_id long, ls string")
    b = spark.createDataFrame([("70+2", 2)], "ls string, sofifa_id long")
    stacked = stack_snapshots({2015: a, 2016: b})
    resolved = cleaning.resolve_ratings(stacked).orderBy("year").collect()
    assert [(r.sofifa_id, r.ls, r.year) for r in resolved] == [(1, 70, 2015), (2, 72, 2016)]


def test_stack_rejects_different_columns(spark):
    from roster_analytics.sources.snapshot_files import stack_snapshots

    a = spark.createDataFrame([(1, "70")], "sofifa_id long, ls string")
    b = spark.createDataFrame([(2,)], "sofifa_id long")
    with pytest.raises(ValueError):
        stack_snapshots({2015: a, 2016: b})


def test_range_check_does_not_repeat_the_resolution(spark):
    df = spark.createDataFrame([("70+2",)], "ls string")
    extracts = lambda found: found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract")
    assert extracts(cleaning.resolve_in_range(df)) == extracts(cleaning.resolve_ratings(df)) > 0


def test_usual_cells_avoid_costly_parsing(spark):
    """Missing ratings are done before any regular expression, and dates are cast instead of parsed by a pattern."""
    rows = spark.createDataFrame([(None, "2019-02-03"), ("70+2", "0000-01-01"), ("101", "2019-02-03\n"), ("-", "2019-02-30")], "st string, dob string")
    found = cleaning.parse_dates(cleaning.resolve_in_range(rows))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("isnull(") < plan.index("regexp_extract(") and "gettimestamp" not in plan
    assert [(r.st, r.dob and str(r.dob)) for r in found.collect()] == [(None, "2019-02-03"), (72, None), (None, None), (None, None)]
