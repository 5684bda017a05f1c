"""Approximate aggregates for very large tables.

``approx_distinct_count_by`` uses HyperLogLog++ (``approx_count_distinct``): each group keeps a
fixed-size sketch, so a group holding a third of all rows costs no more memory than a small one.
Small groups, where a relative error is most visible, are recounted exactly; only the rows of
those groups take part in the recount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def approx_distinct_count_by(
    df: DataFrame,
    group: Sequence[str],
    entity: str,
    rsd: float = 0.01,
    exact_below: int = 64,
    alias: str = "n_players",
) -> DataFrame:
    """Estimated distinct non-NULL ``entity`` per group; groups estimated below ``exact_below`` are exact."""
    estimates = df.groupBy(*group).agg(F.approx_count_distinct(entity, rsd).alias("_est"))
    small = estimates.where(F.col("_est") < exact_below).select(*group)
    small_rows = df.join(small, _null_safe_on(df, small, group), "left_semi")
    exact = small_rows.groupBy(*group).agg(F.count_distinct(entity).alias("_exact"))
    joined = estimates.join(exact, _null_safe_on(estimates, exact, group), "left")
    return joined.select(*[estimates[k] for k in group], F.coalesce("_exact", "_est").alias(alias))


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, values of ``value`` at the given quantiles with rank error at most n / ``accuracy``."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*group).agg(q.alias("_q"))
    value_type = df.schema[value].dataType
    return out.select(*group, *[F.col("_q")[i].cast(value_type).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, group: Sequence[str], value: str, min_share: float, alias: str = "approx_rows") -> DataFrame:
    """Per group, the non-NULL values holding at least ``min_share`` of the group's rows, with counts.

    Counting per (group, value) is combined map-side, so the shuffle carries one partial count
    per value and input partition; only values above the share survive.
    """
    totals = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias(alias))
    joined = counts.join(totals, list(group))
    return joined.where(F.col(alias) >= F.col("_n") * F.lit(min_share)).select(*group, value, alias)
