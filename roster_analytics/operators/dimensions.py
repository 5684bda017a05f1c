"""Joins against small dimension tables (clubs, countries).

A dimension is broadcast only after its row count is checked against a bound; above the bound
the join is left to the planner (sort-merge, or a broadcast chosen by adaptive execution from
runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it holds at most ``max_rows`` rows, else unchanged."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def join_dimension(facts: DataFrame, dim: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    return facts.join(sized_broadcast(dim), on, how)
