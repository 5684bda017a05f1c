"""Top-k selection.

``top_k`` is a global ``ORDER BY ... LIMIT k`` that Spark plans as ``TakeOrderedAndProject``:
each partition keeps its own k best rows, so only k rows per partition reach the final task.
``top_k_per_group`` filters ``row_number() <= k`` over a window; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so a group holding a large share of the rows is cut
down to k rows per input partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (all rows if fewer), numbered from 1 in ``rank_column``."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_column, *[c for c in best.columns])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Per group, the first ``k`` rows by ``order``, numbered from 1; ties broken only by ``order``."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(window)).where(F.col(rank_column) <= k)


def standing(df: DataFrame, group: Sequence[str], measure: str, rank_column: str = "rank") -> DataFrame:
    """Competition rank of ``measure`` (largest first) within each group: 1 + number of larger values."""
    window = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_column, F.rank().over(window))
