"""Whole-row identity: exact repeats, per-key conflicts and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from roster_analytics.schema import KEY_COLUMNS


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row of ``df``: equal for rows that agree in every column (NULL equal to NULL), else different.

    It stands for the row in comparisons, so that 32 bytes cross the network instead of all columns.
    """
    whole = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    text = F.to_json(F.struct(*df.columns), {"timestampFormat": f"{whole}XXX", "timestampNTZFormat": whole})
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _with_repeated_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` with a hash of ``keys`` as ``_key``, and the hashes that more than one row has."""
    marked = df.withColumn("_key", F.xxhash64(*keys))
    return marked, marked.groupBy("_key").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_key")


def distinct_rows(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """``columns`` of ``df`` with exact repeats (every column of ``df`` equal) counted once.

    Repeats share their ``keys``, so only rows whose keys occur more than once are compared as a whole, by a
    digest. All others are read in ``columns`` alone.
    """
    marked, repeated = _with_repeated_keys(df, keys)
    alone = marked.join(repeated, "_key", "left_anti").select(*columns)
    compared = marked.join(repeated, "_key", "left_semi").select(*columns, row_digest(df).alias("_row"))
    return alone.union(compared.distinct().drop("_row"))


def row_copies(df: DataFrame, alias: str = "n_copies") -> DataFrame:
    """One row, with all columns, per distinct whole row and the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(alias))


def key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one different whole row: keys, n_rows (all copies), n_distinct."""
    marked, repeated = _with_repeated_keys(df, keys)
    copies = marked.join(repeated, "_key", "left_semi").select(*keys, row_digest(df).alias("_row")).groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_distinct") > 1)


def _present(df: DataFrame, column: str):
    """Non-missing cells of ``column`` (NaN counts as missing in floating columns)."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        return F.count(F.when(~F.isnan(c), c))
    return F.count(c)


def _unpivot_counts(columns: Sequence[str], prefix: str):
    return F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(prefix + c).alias("n_missing")) for c in columns])
    )


def missing_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per column (and ``by`` group): NULL (or NaN) count and its share of the rows.

    One aggregation counts the present cells of every column in a single scan (plain counts keep
    the generated code small); the wide result row is then unpivoted into one row per column.
    """
    columns = list(df.columns)
    aggs = [_present(df, c).alias("p_" + c) for c in columns]
    counted = (df.groupBy(*by) if by else df.groupBy()).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    missing = counted.select(*by, "_rows", *[(F.col("_rows") - F.col("p_" + c)).alias("m_" + c) for c in columns])
    long = missing.select(*by, "_rows", _unpivot_counts(columns, "m_"))
    return long.select(
        "column_name",
        *by,
        F.col("n_missing").cast("bigint").alias("n_missing"),
        F.try_divide(F.col("n_missing"), F.col("_rows")).cast("double").alias("ratio"),
    )


def sparse_columns(profile: DataFrame, threshold: float = 0.5, keep: Sequence[str] = ("nation_position",)) -> DataFrame:
    """Columns of a missing profile whose share is above ``threshold``, except ``keep``."""
    return profile.where((F.col("ratio") > threshold) & ~F.col("column_name").isin(*keep)).select("column_name", "ratio")
