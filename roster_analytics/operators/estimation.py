"""Estimates of every column of a row from its other columns, learnt from other individuals only.

Individuals are dealt into folds. For each fold a ridge regression of every column on all others is fitted to
the rows of the other folds, so neither the column's own value nor anything else of the same individual's column
takes part in its estimate. One pass over the rows gathers sums of products for each fold and group. They have
a fixed size, are whole numbers and so exact in any order, and give the models of all columns at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDGE = 1.0  # added to the variance of each column, so that columns that say the same share their weight


def _known(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Values with 0 for NULL, and 1 where there is a value."""
    table = np.stack(values.to_numpy())
    present = ~np.isnan(table)
    return np.where(present, table, 0.0), present.astype(np.float64)


def _sums_of_products(rows: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """For each (group, fold), the sums of products of all columns, of the marks of their presence, and of 1."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby(["group", "fold"]):
                full = np.column_stack([*_known(part["values"]), np.ones(len(part))])
                sums[key] = sums.get(key, 0) + (full.T @ full).astype(np.int64)
        for (group, fold), total in sums.items():
            yield pd.DataFrame({"group": group, "fold": fold, "cell": np.arange(total.size), "total": total.ravel()})

    parts = rows.select("group", "fold", F.col("values").cast("array<double>").alias("values")).mapInPandas(add, "group int, fold int, cell int, total long")
    cells = parts.groupBy("group", "fold", "cell").agg(F.sum("total").alias("total")).toPandas()  # a fixed number of cells
    found = {}
    for key, part in cells.sort_values("cell").groupby(["group", "fold"]):
        size = int(np.sqrt(len(part)))
        found[key] = part["total"].to_numpy().reshape(size, size)
    return found


def ridge_of_each(sums: np.ndarray, default: float) -> tuple[np.ndarray, np.ndarray]:
    """(means, weights) with which each column is its mean plus the others' distances from their means times ``weights``.

    NULLs stand at their column's mean; ``default`` is the mean of a column without values.
    """
    count = (len(sums) - 1) // 2
    present, rows = sums[-1, count:-1], sums[-1, -1]
    means = np.where(present > 0, sums[-1, :count] / np.maximum(present, 1), default)
    # A value with its NULLs filled, less the mean, is value - mean * presence.
    centre = np.hstack([np.eye(count), -np.diag(means), np.zeros((count, 1))])
    inverse = np.linalg.inv(centre @ sums @ centre.T / max(rows, 1) + RIDGE * np.eye(count))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return means, weights


def estimate_from_others(
    rows: DataFrame, individual: str, folds: int = 5, low: float = 0.0, high: float = 100.0
) -> DataFrame:
    """``rows`` with the column ``estimates``: for each entry of ``values`` an estimate between ``low`` and ``high``.

    ``values`` is an array of whole numbers, equally long in all rows, with NULL for what is not known. Rows of each
    ``group`` (a small int) get models of their own. Where a group has no other individuals to learn from, the
    estimate is the middle of ``low`` and ``high``.
    """
    dealt = rows.withColumn("fold", F.pmod(F.xxhash64(individual), F.lit(folds)).cast("int"))
    sums = _sums_of_products(dealt)
    models = {}
    for group, fold in sums:
        others = [part for (g, f), part in sums.items() if g == group and f != fold]
        models[group, fold] = ridge_of_each(sum(others, np.zeros_like(sums[group, fold])), (low + high) / 2)

    kept = rows.columns

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["group", "fold"]):
                means, weights = models[key]
                values, present = _known(part["_doubles"])
                found = np.clip(means + (values - means * present) @ weights, low, high)
                yield part.assign(estimates=list(found))[[*kept, "estimates"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return dealt.withColumn("_doubles", F.col("values").cast("array<double>")).mapInPandas(estimate, f"{schema}, estimates array<double>")
