"""Toxicity scores by a chain of linear classifiers.

The categories are predicted one after another from a document's distinct words. Each later model
also gets the probabilities of the earlier categories. While it learns, these come from models that
did not see the document (out-of-fold predictions), so that it trusts them as much as they deserve.

Nulls: a null text has no words and gets the scores that no words get; labelled rows with a null
category or text teach nothing. Repeated labels of a document all count; of several texts with one
id, the first in byte order teaches. Without labelled rows every score is 0.5. An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.imatch import term_hashes
from roster_analytics.sources.tables import read_table

FEATURES = 1 << 18  # weights of hashed words; an intercept and the earlier categories follow


def words(text: str | None) -> np.ndarray:
    """Feature numbers of the distinct words of ``text``, and the intercept."""
    return np.append(np.unique(term_hashes(text) % np.uint64(FEATURES)).astype(np.int32), np.int32(FEATURES))


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: list[np.ndarray], earlier: np.ndarray, wanted: np.ndarray, steps: int = 120, decay: float = 1e-4, clear: float = 5.0) -> np.ndarray:
    """Weights of a logistic regression on word numbers and dense ``earlier`` columns, by full-batch Adam.

    Only words that go with the category more or less often than chance allows, by ``clear``
    standard deviations, get a weight; the many others would only be learnt by heart.
    """
    weights = np.zeros(FEATURES + 1 + earlier.shape[1])
    if not len(rows):
        return weights
    flat, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    starts = np.cumsum(sizes) - sizes
    found, share = np.bincount(flat, minlength=len(weights)), wanted.mean()
    off = np.abs(np.bincount(flat, np.repeat(wanted, sizes), len(weights)) - found * share) - 0.5
    used = off > clear * np.sqrt(found * share * (1 - share))
    used[FEATURES:] = True
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.add.reduceat(weights[flat], starts) + earlier @ weights[FEATURES + 1 :]
        miss = (probability(margin) - wanted) / len(rows)
        slope = np.bincount(flat, np.repeat(miss, sizes), len(weights)) + decay * weights
        slope[FEATURES + 1 :] += miss @ earlier
        slope[~used] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


def predict(models: Sequence[np.ndarray], row: np.ndarray) -> list[float]:
    """Probability of each category in turn, for the word numbers of one document."""
    found: list[float] = []
    for weights in models:
        found.append(float(probability(weights[row].sum() + np.dot(found, weights[FEATURES + 1 :]))))
    return found


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = 10_000, folds: int = 3) -> list[np.ndarray]:
    """Weights of one model per category, in order, learnt from at most ``sample`` labelled documents.

    ``labels`` has doc_id and one 0/1 column per category. Only the word numbers of the sample are collected.
    """
    usable = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(sample)

    @F.arrow_udf("array<int>")
    def numbers(texts: pa.Array) -> pa.Array:
        return pa.array([words(t.as_py()) for t in texts], pa.list_(pa.int32()))

    wanted_ids = F.broadcast(chosen.select("doc_id").distinct())
    known = docs.where("text is not null").join(wanted_ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    table = known.join(F.broadcast(chosen), "doc_id").select("doc_id", numbers("text").alias("words"), *categories).toArrow().sort_by("doc_id")
    rows = [np.asarray(r.values) for r in table.column("words")] if table.num_rows else []
    fold = np.arange(len(rows)) % folds
    earlier, models = np.zeros((len(rows), 0)), []
    for category in categories:
        wanted = table.column(category).to_numpy()
        models.append(fit(rows, earlier, wanted))
        unseen = np.zeros(len(rows))
        for k in range(folds if len(models) < len(categories) else 0):
            seen = np.flatnonzero(fold != k)
            weights = fit([rows[i] for i in seen], earlier[seen], wanted[seen])
            for i in np.flatnonzero(fold == k):
                unseen[i] = probability(weights[rows[i]].sum() + earlier[i] @ weights[FEATURES + 1 :])
        earlier = np.column_stack([earlier, unseen])
    return models


def score(docs: DataFrame, models: Sequence[np.ndarray], categories: Sequence[str]) -> DataFrame:
    """``docs`` with p_<category>, the probability of each category."""
    models = [m.astype(np.float32) for m in models]

    @F.arrow_udf("array<double>")
    def chained(texts: pa.Array) -> pa.Array:
        return pa.array([predict(models, words(t.as_py())) for t in texts], pa.list_(pa.float64()))

    return docs.withColumn("_scores", chained("text")).withColumns(
        {f"p_{c}": F.col("_scores")[k] for k, c in enumerate(categories)}).drop("_scores")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is toxic, from a chain that first judges its quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    categories = ["quality", "toxic"]
    scored = score(docs, learn_chain(docs, read_table(spark, data_dir, "labels"), categories), categories)
    return scored.select("doc_id", (F.col("p_toxic") > 0.5).alias("toxic"), "p_toxic", "p_quality")
