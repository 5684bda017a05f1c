"""Rating forecasts: better than no change, and blind to the year that they forecast."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roster_analytics.plans import forecasting
from tests.conftest import data_root


@pytest.fixture(scope="module")
def players(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "player_snapshots.parquet")).select("sofifa_id", "year", "overall", "potential", "age").cache()


def test_forecast_beats_no_change(spark, players):
    found = forecasting.overall_forecast(spark, os.path.join(data_root(), "sf0.01"))
    best = players.groupBy("year", "sofifa_id").agg(F.max("overall").alias("overall")).collect()
    overall = {(r["year"], r["sofifa_id"]): r["overall"] for r in best}
    rows = {(r["target_year"], r["sofifa_id"]): r for r in found.collect()}
    assert set(rows) == {(year + 1, player) for year, player in overall if year >= 2019}
    assert all(0 <= r["predicted_overall"] <= 100 and r["current_overall"] == overall[year - 1, player] for (year, player), r in rows.items())
    known = [(r, overall[key]) for key, r in rows.items() if key in overall]
    assert sum(abs(r["predicted_overall"] - true) for r, true in known) < 0.9 * sum(abs(r["current_overall"] - true) for r, true in known)


def test_later_years_change_no_forecast(players):
    forecast = lambda rows: {r["sofifa_id"]: r["predicted_overall"] for r in forecasting.forecast_year(forecasting.rating_steps(rows), 2020).collect()}
    everything, before = forecast(players), forecast(players.where("year < 2020"))
    assert everything.keys() == before.keys() and all(abs(v - before[k]) < 1e-6 for k, v in everything.items())


def test_without_a_past_ratings_stay(spark):
    rows = spark.createDataFrame([(1, 2019, 70, 75, 20), (1, 2019, 72, 75, 20)], "sofifa_id long, year int, overall int, potential int, age int")
    assert [tuple(r) for r in forecasting.forecast_year(forecasting.rating_steps(rows), 2020).collect()] == [(2020, 1, 72, 72.0)]
    assert forecasting.forecast_year(forecasting.rating_steps(rows.limit(0)), 2020).count() == 0
