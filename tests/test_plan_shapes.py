"""Physical plan properties that matter at scale: top-k without a global sort, filters pushed
into the parquet scan, per-group limits before the shuffle, and no Python evaluation."""

from __future__ import annotations

import pytest

from roster_analytics.plans import clubs, players, questions, quality, updates


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_k_is_take_ordered(spark, small_dir):
    text = formatted(questions.largest_clubs_job(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_year_filter_reaches_scan(spark, small_dir):
    text = formatted(questions.clubs_by_expiring_contracts_job(spark, small_dir))
    assert "PushedFilters" in text and "EqualTo(year,2017)" in text
    assert "EqualTo(contract_valid_until,2021)" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = formatted(questions.popular_nationality_job(spark, small_dir))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("player_url" not in line and "attacking_crossing" not in line for line in schema_lines)


def test_per_group_top_k_limits_before_shuffle(spark, small_dir):
    text = formatted(players.prospects_by_potential_gap(spark, small_dir))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [
    questions.most_improved_players_job, quality.constraint_audit,
    clubs.club_turnover, updates.latest_player_state,
])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
