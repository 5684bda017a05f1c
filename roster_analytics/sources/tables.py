"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "player_snapshots"
UPDATES = "roster_updates"
CLUBS = "clubs"
COUNTRIES = "countries"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPDATES)


def clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLUBS)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRIES)
