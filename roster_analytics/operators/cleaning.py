"""Preparation steps from raw snapshot rows to the curated players table.

Each step is one ``select`` over the whole frame, so the plan stays a handful of projections
however many columns are touched. The order matters: ratings are range-checked before the
means are taken, so an out-of-range rating is left out of the mean and then filled by it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roster_analytics.functions.dates import parse_date
from roster_analytics.functions.ratings import in_range, resolve_rating
from roster_analytics.operators.partitioning import spread
from roster_analytics.schema import (
    CURATED_COLUMNS,
    DATE_COLUMNS,
    IMPUTED_COLUMNS,
    RATING_COLUMNS,
    SPARSE_COLUMNS,
)

log = logging.getLogger(__name__)


def drop_sparse_columns(df: DataFrame, columns: Sequence[str] = SPARSE_COLUMNS) -> DataFrame:
    """``df`` without ``columns``; every row and every other column is unchanged."""
    return df.drop(*columns)


def _replace(df: DataFrame, new_columns: dict) -> DataFrame:
    """One projection replacing the given columns in place, keeping column order."""
    return df.select(*[new_columns[c].alias(c) if c in new_columns else F.col(c) for c in df.columns])


def _rating_transform(
    df: DataFrame, columns: Sequence[str], modifier_digits: int | None, between: tuple[int, int] | None = None
) -> DataFrame:
    """Rating text of ``columns`` resolved to int through one array ``transform``, NULL outside ``between`` if given.

    Packing the columns keeps the plan to one lambda instead of one large expression tree per
    column, which keeps the optimizer fast and the generated code small. Single values are compared with
    ``between`` only in rows whose smallest or largest lies outside.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    tmp = "__ratings"
    others = [c for c in df.columns if c not in present]
    staged = df.select(*others, F.transform(F.array(*present), lambda x: resolve_rating(x, modifier_digits)).alias(tmp))
    if between:
        fits = (F.array_min(tmp) >= between[0]) & (F.array_max(tmp) <= between[1])
        staged = staged.select(*others, F.when(fits, F.col(tmp)).otherwise(F.transform(tmp, lambda x: in_range(x, *between))).alias(tmp))
    positions = {c: i for i, c in enumerate(present)}
    return staged.select(
        *[F.col(tmp)[positions[c]].alias(c) if c in positions else F.col(c) for c in df.columns]
    )


def resolve_ratings(
    df: DataFrame, columns: Sequence[str] = RATING_COLUMNS, modifier_digits: int | None = None
) -> DataFrame:
    """Rating text columns resolved to int (base plus modifier), not yet range-checked."""
    return _rating_transform(df, columns, modifier_digits)


def null_out_of_range(df: DataFrame, columns: Sequence[str] = RATING_COLUMNS, low: int = 0, high: int = 100) -> DataFrame:
    """Values outside [low, high] in ``columns`` become NULL; nothing is clamped, no row dropped."""
    present = [c for c in columns if c in df.columns]
    return _replace(df, {c: in_range(F.col(c), low, high) for c in present})


def resolve_in_range(
    df: DataFrame,
    columns: Sequence[str] = RATING_COLUMNS,
    modifier_digits: int | None = None,
    low: int = 0,
    high: int = 100,
) -> DataFrame:
    """``resolve_ratings`` followed by ``null_out_of_range`` in a single pass."""
    return _rating_transform(df, columns, modifier_digits, (low, high))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, int | None]:
    """Mean of each column over all rows, truncated toward zero; None for an all-NULL column.

    One aggregation job returns a single row of ``len(columns)`` numbers to the driver; its size
    does not depend on the data. NaN counts as missing in floating columns.
    """
    if not columns:
        return {}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for c in columns:
        value = F.col(c)
        if types[c].typeName() in ("float", "double"):
            value = F.when(~F.isnan(value), value)
        aggs.append(F.avg(value).cast("long").alias(c))
    row = df.agg(*aggs).first()
    return {c: row[c] for c in columns}


def yearly_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(year, column, total, present): what each year adds to the mean of each of ``columns``."""
    aggs = [F.struct(F.lit(c).alias("column"), F.sum(c).cast("long").alias("total"), F.count(c).alias("present")) for c in columns]
    return df.groupBy("year").agg(F.array(*aggs).alias("sums")).select("year", F.inline("sums"))


def merged_means(sums: DataFrame) -> dict[str, int | None]:
    """Truncated means over all years from the rows of :func:`yearly_sums`."""
    mean = F.try_divide(F.sum("total"), F.sum("present")).cast("long")
    return {r["column"]: r["mean"] for r in sums.groupBy("column").agg(mean.alias("mean")).collect()}


def impute_mean(
    df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS, means: dict[str, int | None] | None = None
) -> DataFrame:
    """Fill NULLs of ``columns`` with each column's truncated global mean; present values never change.

    The means come from ``column_means`` unless given. They are inlined as literals, so the fill is
    a plain projection with no join.
    """
    present = [c for c in columns if c in df.columns]
    if means is None:
        means = column_means(df, present)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fills = {}
    for c in present:
        fill = means.get(c)
        if fill is None:
            continue
        if isinstance(types[c], NumericType) and types[c].typeName() in ("float", "double"):
            fills[c] = F.when(F.isnan(c) | F.col(c).isNull(), F.lit(fill).cast(types[c])).otherwise(F.col(c))
        else:
            fills[c] = F.coalesce(F.col(c), F.lit(fill).cast(types[c]))
    return _replace(df, fills)


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Date text columns parsed into dates; anything not a real date in ``pattern`` becomes NULL."""
    present = [c for c in columns if c in df.columns]
    return _replace(df, {c: parse_date(F.col(c), pattern) for c in present})


def clean_ratings(df: DataFrame, modifier_digits: int | None = None) -> DataFrame:
    """Drop the sparse columns, resolve rating text and null ratings outside 0-100."""
    dropped = drop_sparse_columns(df, [c for c in SPARSE_COLUMNS if c in df.columns])
    return resolve_in_range(dropped, modifier_digits=modifier_digits)


def prepare_players(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    modifier_digits: int | None = None,
    date_pattern: str = "yyyy-MM-dd",
    means: dict[str, int | None] | None = None,
) -> DataFrame:
    """Raw stacked snapshot rows -> curated rows in curated column order.

    ``columns`` restricts the output (and the rating resolution and mean computation) to the
    columns a caller needs; by default all curated columns present in ``raw`` are kept. ``means``
    can supply fill values computed elsewhere, for example over all years when only one year is
    re-prepared.
    """
    available = [c for c in CURATED_COLUMNS if c in raw.columns]
    wanted = available if columns is None else list(columns)
    cleaned = clean_ratings(spread(raw.select(*wanted)), modifier_digits)
    to_fill = [c for c in IMPUTED_COLUMNS if c in wanted]
    if means is None:
        means = column_means(cleaned, to_fill)
    filled = impute_mean(cleaned, to_fill, means)
    return parse_dates(filled, [c for c in DATE_COLUMNS if c in wanted], date_pattern)
