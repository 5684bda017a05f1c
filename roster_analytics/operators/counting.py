"""Grouped distinct counts and the modes built on them.

``count(DISTINCT name)`` per group is planned as two aggregations: the first is keyed on
(group, name), so a group with very many names is spread over many tasks, and the second only
adds up partial counts per group. Both have a map-side partial step, so repeated rows collapse
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count_by(
    df: DataFrame, group: Sequence[str], entity: str = "long_name", alias: str = "n_players"
) -> DataFrame:
    """Distinct non-NULL ``entity`` values per group; a NULL key is a group of its own."""
    return df.groupBy(*group).agg(F.count_distinct(F.col(entity)).alias(alias))


def mode_by_distinct(
    df: DataFrame,
    column: str,
    entity: str = "long_name",
    by: Sequence[str] = (),
    value_alias: str = "value",
    count_alias: str = "n_players",
) -> DataFrame:
    """Per ``by`` group, the non-NULL ``column`` value held by the most distinct ``entity`` values.

    Ties go to the smallest value. NULL is never chosen; a group with only NULL values has no row.
    """
    counts = distinct_count_by(df.where(F.col(column).isNotNull()), [*by, column], entity, count_alias)
    return pick_largest(counts, by, column, count_alias, value_alias)


def pick_largest(
    counts: DataFrame, by: Sequence[str], value: str, count: str, value_alias: str | None = None
) -> DataFrame:
    """Per ``by`` group of ``counts``, the row with the largest ``count``, ties to the smallest ``value``."""
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col(count).alias("n")),
                    F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))
    picked = counts.groupBy(*by).agg(best.alias("best")).where(F.col("best").isNotNull())
    return picked.select(*by, F.col("best.v").alias(value_alias or value), F.col("best.n").alias(count))


def uniform_group_sizes(counts: DataFrame, by: Sequence[str], measure: str = "n_players") -> DataFrame:
    """Per ``by`` group: number of counted groups and whether they all hold the same ``measure``."""
    return counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_clubs"),
        F.coalesce(F.min(measure) == F.max(measure), F.lit(True)).alias("all_equal"),
    )
