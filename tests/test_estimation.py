"""Estimates of ratings: what they may depend on, and how close they come."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roster_analytics.operators.estimation import estimate_from_others
from roster_analytics.plans.learning import estimate_ratings
from roster_analytics.schema import DETAIL_COLUMNS

SCHEMA = "player long, year int, group int, values array<int>"


def test_estimates_use_no_own_value_of_the_column(spark):
    rng, rows = random.Random(6), []
    for player in range(80):
        skill = rng.randint(20, 80)
        for year in (2019, 2020):
            cells = [skill + rng.randint(-3, 3), 100 - skill + rng.randint(-3, 3), skill // 2 + rng.randint(-3, 3)]
            rows.append((player, year, 0, [None if rng.random() < 0.1 else c for c in cells]))
    rows.append((900, 2020, 1, [None, 7, 7]))  # alone in its group
    changed = [(p, y, g, [v[0], {2019: 0, 2020: None}[y], v[2]] if p == 5 else v) for p, y, g, v in rows]
    first, second = ({(r["player"], r["year"]): r["estimates"] for r in estimate_from_others(spark.createDataFrame(data, SCHEMA), "player").collect()} for data in (rows, changed))
    assert all(first[5, year][1] == second[5, year][1] and first[5, year][0] != second[5, year][0] for year in (2019, 2020))
    assert first[900, 2020] == [50.0, 50.0, 50.0] and len(first) == len(rows)
    errors = [abs(v - e) for p, y, _, values in rows[:-1] for v, e in zip(values, first[p, y]) if v is not None]
    assert sum(errors) / len(errors) < 5


def test_gaps_are_filled_closer_than_by_means(spark, small_dir, tmp_path):
    cells = estimate_ratings(spark, small_dir, str(tmp_path / "filled")).cache()
    raw = spark.read.parquet(f"{small_dir}/player_snapshots.parquet")
    assert cells.count() == raw.count() * len(DETAIL_COLUMNS) and cells.where("estimate is null or not estimate between 0 and 100").isEmpty()
    means = cells.groupBy("rating_column").agg(F.avg("rating").alias("mean"))
    error, simple = cells.join(means, "rating_column").agg(F.avg(F.abs(F.col("estimate") - F.col("rating"))), F.avg(F.abs(F.col("mean") - F.col("rating")))).first()
    assert error <= simple / 2
    filled = spark.read.parquet(str(tmp_path / "filled"))
    assert filled.columns == ["sofifa_id", "year", *DETAIL_COLUMNS] and filled.dropna().count() == raw.count()
