"""Helpers that the corpus operators share: stored intermediate tables, row identity and exact positions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roster_analytics.sources.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
ROW = "_row_id"  # a document's own number, see keyed()


def matching(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null equals null; the columns of ``right`` named in ``columns`` are left out."""
    renamed = right.select(*(F.col(c).alias(f"_right_{c}") if c in columns else F.col(c) for c in right.columns))
    on = reduce(lambda a, b: a & b, (left[c].eqNullSafe(renamed[f"_right_{c}"]) for c in columns))
    return left.join(renamed, on, how).drop(*(f"_right_{c}" for c in columns))


def positions(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "position") -> DataFrame:
    """``rows`` with the column ``name``: 0, 1, 2, ... in ``order`` inside each group of ``within``.

    One range exchange sorts all rows; the sorted table is stored, and a position is the place in
    its task plus the rows of the group in earlier tasks. A group of any size is spread over many tasks.
    """
    keys = [*within, *order]
    placed = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()),
        "positions",
    )
    runs = placed.groupBy("_task", *within).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    return (
        matching(placed, runs, ["_task", *within])
        .withColumn(name, F.col("_place") - F.col("_first") + F.col("_before"))
        .drop("_task", "_place", "_first", "_before")
    )


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``ROW``, a unique long in the order of ``doc_id``.

    It is ``doc_id`` itself if that is a whole number, unique and never null. Otherwise rows are numbered
    in the order of ``doc_id`` (null first) and text, so that repeated ids stay documents of their own.
    """
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return positions(docs, ["doc_id", "text"], name=ROW)
    doubtful = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count()
    if not doubtful:
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    return positions(docs, ["doc_id", "text"], name=ROW)
