"""Argument checks shared by the question operators.

Bad arguments raise ``TypeError`` before any Spark work starts, so a caller never gets a
half-built plan. Booleans are rejected as counts even though Python treats them as ints.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from roster_analytics.schema import SNAPSHOT_YEARS

ALL_YEARS = "all"


def check_frame(df: object, columns: Iterable[str]) -> DataFrame:
    if not isinstance(df, DataFrame):
        raise TypeError("expected a Spark DataFrame of player rows")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise TypeError(f"player rows lack the columns {missing}")
    return df


def check_count(k: object, minimum: int = 1, name: str = "k") -> int:
    if isinstance(k, bool) or not isinstance(k, int):
        raise TypeError(f"{name} must be an integer")
    if k < minimum:
        raise TypeError(f"{name} must be at least {minimum}")
    return k


def check_year(year: object, allow_all: bool = False, years: Iterable[int] = SNAPSHOT_YEARS) -> int | str:
    if allow_all and year == ALL_YEARS:
        return ALL_YEARS
    if isinstance(year, bool) or not isinstance(year, int):
        raise TypeError("year must be an integer" + (' or "all"' if allow_all else ""))
    valid = list(years)
    if year not in valid:
        raise TypeError(f"year must be one of {valid}" + (' or "all"' if allow_all else ""))
    return year
