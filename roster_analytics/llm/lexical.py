"""Ranked lexical search by the NRA algorithm (no random access).

A document scores, for each term that it shares with an item, the term's weight times how much of
the document the term makes up. Each task indexes its documents in parts: a term's list holds its
documents from the highest impact down. An item reads the lists of all its terms in step, one level
of impact after the other. What was read is a document's lower bound; the terms not seen in it yet,
at the highest impact still unread, make its upper bound. Reading goes on until no document outside
the best ``k`` can reach them, ties included, and their own bounds have met. The best of a task's
earlier parts set the mark for the later ones, so most of these are left after the first level.

Items come in blocks, each small enough to be sent to every task. Weights rest on counts over all documents.

Nulls: a null text has no terms. Repeated documents are ranked each; rows with the same ``item_id``
(null included) are one item with the terms of all its different texts. An item without a matching document has no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from roster_analytics.llm.common import ROW, keyed
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

# Digits, ASCII letters (in lower case) and all bytes of other characters stay; anything else is a blank.
TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
PART = 2_000_000  # words of the documents that a task indexes at once
KNOWN = 300_000  # different terms that a task counts before it passes them on
BLOCK = 200_000  # terms of the items that are searched together
LEVELS = (0.9, 0.7, 0.4)  # shares of a part's impacts below the first levels; the last level is everything


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERMS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """(term, documents, words): how many texts hold a term; the null term counts all texts with terms, and their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(known: Counter[bytes | None], words: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(known), pa.binary()), pa.array(list(known.values()), pa.int64()), pa.array([0 if t else words for t in known], pa.int64())],
                ["term", "documents", "words"])

        known, words = Counter(), 0
        for text in chain.from_iterable(batch.column(0) for batch in batches):
            terms = terms_of(text.as_py())
            if terms:
                known.update({None, *terms})
                words += len(terms)
            if len(known) > KNOWN:
                yield rows(known, words)
                known, words = Counter(), 0
        yield rows(known, words)

    counted = docs.select("text").mapInArrow(count, "term binary, documents long, words long")
    return counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times) of ``items``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                terms = Counter(terms_of(text.as_py()))
                ids = batch.column(0).take(pa.array([row] * len(terms), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(list(terms), pa.binary()), pa.array(list(terms.values()), pa.int64())], ["item_id", "term", "times"])

    kind = StructType([items.schema["item_id"], *StructType.fromDDL("term binary, times long")])
    return items.select("item_id", "text").distinct().mapInArrow(split, kind).groupBy("item_id", "term").agg(F.sum("times").alias("times"))


class Postings:
    """Impact-sorted lists of the documents in one part."""

    def __init__(self, words: list[np.ndarray], sizes: list[int], terms: int, texts: int, total: int) -> None:
        n = np.array(sizes, np.int64)
        length = 75 + 25 * n * texts // total
        keys = np.concatenate(words) + np.repeat(np.arange(len(n)) * terms, [len(w) for w in words])
        keys, times = np.unique(keys, return_counts=True)
        term, doc = keys % terms, keys // terms
        impact = 10**9 * times // (1000 * times + 12 * length[doc])
        order = np.lexsort((-impact, term))
        term, self.documents, self.docs, self.impacts = term[order], len(n), doc[order], impact[order]
        # After level r, every unread impact is at most bounds[r].
        self.bounds = [*sorted({int(b) for b in np.quantile(impact, LEVELS)} if len(impact) else (), reverse=True), 0]
        level = np.searchsorted(-np.array(self.bounds), -self.impacts)
        read = np.bincount(term * len(self.bounds) + level, minlength=terms * len(self.bounds))
        self.ends = np.concatenate([[0], np.cumsum(read)])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of the best ``k``, and of those that tie with them; none scores below ``mark``."""
        low, seen = np.zeros(self.documents), np.zeros(self.documents)  # whole numbers below 2^53
        for level, bound in enumerate(self.bounds):
            place = terms * len(self.bounds) + level
            first, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            docs, weight = self.docs[at], np.repeat(weights, sizes)
            low += np.bincount(docs, weight * self.impacts[at], self.documents)
            seen += np.bincount(docs, weight, self.documents)
            high = low + bound * (weights.sum() - seen)
            if self.documents > k:
                mark = max(mark, np.partition(low, -k)[-k])
            open_docs = np.flatnonzero(high >= max(mark, 1))
            if (high[open_docs] == low[open_docs]).all():
                break
        return open_docs, low[open_docs].astype(np.int64)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0, ties by document id."""
    docs = keyed(docs.select("doc_id", "text"))
    counts = stored(term_counts(docs), "term-counts")
    texts, total = counts.where("term is null").agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    rarity = F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("documents") + 1)))
    weighted = item_terms(items).join(counts, "term").select("item_id", "term", (rarity * F.col("times")).cast("long").alias("weight")).where("weight > 0")
    weighted = stored(weighted, "item-terms")
    blocks = max(1, -(-weighted.count() // BLOCK))
    found = None
    for block in range(blocks):
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = stored(_search_block(docs, [(r["item_id"], bytes(r["term"]), r["weight"]) for r in rows], items.schema["item_id"], texts, total, k), "found")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), ROW)
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(docs.select(ROW, "doc_id"), ROW).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, weighted: list[tuple[object, bytes, int]], item_id: StructField, texts: int, total: int, k: int) -> DataFrame:
    """(item_id, row id, score): the best ``k`` documents of every task for each item."""
    number = {term: i for i, term in enumerate(sorted({term for _, term, _ in weighted}))}
    asked: dict[object, list[tuple[int, int]]] = {}
    for item, term, weight in weighted:
        asked.setdefault(item, []).append((number[term], weight))
    names = list(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [tuple(np.array(sorted(own), np.int64).T) for own in asked.values()]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)  # row ids and scores so far

        def read(rows: list[int], words: list[np.ndarray], sizes: list[int]) -> None:
            part, ids = Postings(words, sizes, len(number), texts, total), np.array(rows, np.int64)
            for q, (terms, weights) in enumerate(queries):
                own, scores = best[q]
                docs, fresh = part.best(terms, weights, k, int(scores[-1]) if len(scores) == k else 0)
                if len(docs):
                    own, scores = np.concatenate([own, ids[docs]]), np.concatenate([scores, fresh])
                    order = np.lexsort((own, -scores))[:k]
                    best[q] = own[order], scores[order]

        rows, words, sizes, held = [], [], [], 0
        for row, text in chain.from_iterable(zip(*batch.columns) for batch in batches):
            terms = terms_of(text.as_py())
            known = np.fromiter(map(number.get, terms, repeat(-1)), np.int64, len(terms))
            rows.append(row.as_py()), words.append(known[known >= 0]), sizes.append(len(terms))
            held += len(terms)
            if held > PART:
                read(rows, words, sizes)
                rows, words, sizes, held = [], [], [], 0
        if held and number:
            read(rows, words, sizes)
        of = np.repeat(np.arange(len(best)), [len(own) for own, _ in best]).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[q] for q in of], to_arrow_type(item_id.dataType)), pa.array([i for own, _ in best for i in own.tolist()], pa.int64()),
             pa.array([s for _, scores in best for s in scores.tolist()], pa.int64())], ["item_id", ROW, "score"])

    return docs.select(ROW, "text").mapInArrow(run, StructType([item_id, *StructType.fromDDL(f"{ROW} long, score long")]))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
