"""Data quality jobs over raw snapshot rows: value rules, repeats, key conflicts, unknown names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.functions.rules import value_rules
from roster_analytics.operators import cleaning
from roster_analytics.operators.dimensions import sized_broadcast
from roster_analytics.operators.rows import key_conflicts, row_copies
from roster_analytics.schema import RAW_SAMPLE_COLUMNS
from roster_analytics.sources.scratch import new_work_dir
from roster_analytics.sources.tables import clubs, snapshots


def constraint_audit_counts(raw: DataFrame) -> DataFrame:
    """One row per rule: rule, n_violations. ``key_unique`` counts rows beyond the first per key.

    One scan: rows are grouped by key (map-side combined) with their violation counts, and a
    global sum over the keys gives every rule's total.
    """
    rules = value_rules()
    per_key = raw.groupBy("sofifa_id", "year").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    totals = per_key.agg(
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("key_unique"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rules])
    names = ["key_unique", *rules]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("n_violations")) for n in names])))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_audit_counts(snapshots(spark, data_dir))


def flag_rules(raw: DataFrame, keep=("sofifa_id", "year", "long_name")) -> DataFrame:
    """``keep`` columns plus failed_rules (sorted rule names) and is_valid."""
    rules = value_rules()
    failed = F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in sorted(rules)]))
    cols = list(raw.columns) if keep is None else list(keep)
    return raw.select(*cols, failed.alias("failed_rules")).withColumn("is_valid", F.size("failed_rules") == 0)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag every raw row against the value rules, set invalid rows aside and prepare the valid ones.

    Under ``out_dir``, which must not exist yet, ``flagged`` holds all columns of every row, partitioned by
    ``is_valid``; its ``is_valid=false`` part is the quarantine with the failed rules. ``prepared`` holds the
    curated rows made from the valid part. Returns the flags of all rows.
    """
    target = out_dir or new_work_dir(spark, "quarantine")
    flagged = flag_rules(snapshots(spark, data_dir), keep=None)
    flagged.write.partitionBy("is_valid").parquet(os.path.join(target, "flagged"))
    back = spark.read.parquet(os.path.join(target, "flagged"))
    valid = back.where(F.col("is_valid").cast("boolean")).drop("failed_rules", "is_valid")
    cleaning.prepare_players(valid).write.parquet(os.path.join(target, "prepared"))
    return back.select("sofifa_id", "year", "long_name", "failed_rules", F.col("is_valid").cast("boolean").alias("is_valid"))


def dedupe_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_copies(snapshots(spark, data_dir)).select(*RAW_SAMPLE_COLUMNS, "n_copies")


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_conflicts(snapshots(spark, data_dir), ["sofifa_id", "year"])


def unknown_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club names matching no club list entry, with row and player counts and a trimmed-match flag."""
    raw = snapshots(spark, data_dir).where(F.col("club").isNotNull())
    per_club = raw.groupBy("club").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sofifa_id").alias("n_players")
    )
    names = sized_broadcast(clubs(spark, data_dir).select(F.col("club_name")))
    unknown = per_club.join(names, per_club["club"] == names["club_name"], "left_anti")
    trimmed = names.select(F.col("club_name").alias("_trimmed"), F.lit(True).alias("_hit"))
    flagged = unknown.join(trimmed, clean_name(unknown["club"]) == trimmed["_trimmed"], "left")
    return flagged.select("club", "n_rows", "n_players", F.coalesce(F.col("_hit"), F.lit(False)).alias("trimmed_match"))


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = snapshots(spark, data_dir).where(F.col("long_name").isNotNull() & F.col("short_name").isNotNull())
    return (
        raw.groupBy("long_name", "short_name")
        .agg(F.count_distinct("sofifa_id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_ids") > 1)
    )
