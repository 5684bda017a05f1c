"""Row selection on bare columns, so the predicates reach the parquet scan and partition pruning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.validation import ALL_YEARS


def filter_snapshot(
    df: DataFrame,
    year: int | str = ALL_YEARS,
    equals: Mapping[str, object] | None = None,
    predicate: Column | None = None,
    year_column: str = "year",
) -> DataFrame:
    """Rows of one snapshot year (every year for ``"all"``), ANDed with optional equalities.

    ``equals`` maps column names to values; a NULL cell never equals a value, so rows with a
    NULL in a compared column are dropped.
    """
    condition = None
    if year != ALL_YEARS:
        condition = F.col(year_column) == F.lit(year)
    for column, value in (equals or {}).items():
        term = F.col(column) == F.lit(value)
        condition = term if condition is None else condition & term
    if predicate is not None:
        condition = predicate if condition is None else condition & predicate
    return df if condition is None else df.where(condition)
