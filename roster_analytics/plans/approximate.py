"""Approximate reports for very large snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roster_analytics.operators.sketches import approx_distinct_count_by, approx_quantiles, heavy_hitters
from roster_analytics.sources.tables import snapshots


def approx_club_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_count_by(snapshots(spark, data_dir), ["year", "club"], "long_name")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(snapshots(spark, data_dir), ["year"], "value_eur", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_nationalities(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return heavy_hitters(snapshots(spark, data_dir), ["year"], "nationality", min_share)
