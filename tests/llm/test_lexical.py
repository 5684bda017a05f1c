"""Ranked search against scoring every document, over small index parts and the stored tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from roster_analytics.llm import lexical
from tests.llm.rows import make, odd_texts

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def slow_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def slow_search(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    terms = [(doc_id, Counter(slow_terms(text))) for doc_id, text in docs]
    holding = Counter(t for _, own in terms for t in own)
    n_texts, n_words = sum(1 for _, own in terms if own), sum(own.total() for _, own in terms)
    found = set()
    for item, texts in items.items():
        asked = sum((Counter(slow_terms(t)) for t in texts), Counter())
        scores = []
        for doc_id, own in terms:
            score = 0
            for term, times in asked.items():
                if own[term]:
                    m = 100 - 25 + 25 * own.total() * n_texts // n_words
                    weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[term] + 1)))
                    score += times * weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("part, block", [(lexical.PART, lexical.BLOCK), (300, 40)])
def test_search_matches_scoring_everything(spark, monkeypatch, part, block):
    monkeypatch.setattr(lexical, "PART", part)
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "KNOWN", part)
    rng = random.Random(7)
    texts = [*odd_texts(), "Élan ÉLAN élan a_b 7x", "rare-word", *["the same words here"] * 30]
    texts += [" ".join(rng.choices([f"w{k * k}" for k in range(60)], k=rng.randint(1, 60))) for _ in range(200)]
    items = {k: [" ".join(rng.choices((rng.choice(texts) or "x").split() or ["?"], k=8))] for k in range(25)}
    items |= {100: ["the SAME same words", "w1 w4"], 101: [None], 102: ["unheard"], None: ["élan 7x"]}
    rows = [(item, text) for item, own in items.items() for text in own]
    asked = spark.createDataFrame(rows + rows[:3], "item_id long, text string")
    found = lexical.search(make(spark, texts).repartition(3), asked, k=7)
    assert Counter(map(tuple, found.collect())) == Counter(slow_search(list(enumerate(texts)), items, 7))


def test_query_matches_over_stored_tables(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = {r["item_id"]: [r["text"]] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    assert {tuple(r) for r in lexical.search_benchmark(spark, small_dir).collect()} == slow_search(docs, items, 20)


def test_most_parts_are_left_after_the_first_level():
    rng = np.random.default_rng(1)
    words = [rng.integers(0, 50, 40) for _ in range(500)]
    part = lexical.Postings(words, [40] * 500, 50, 500, 20_000)
    terms, weights = np.arange(5), np.full(5, 1000)
    docs, scores = part.best(terms, weights, 3, 0)
    everything = part.best(terms, weights, 500, 0)
    assert sorted(scores)[-3:] == sorted(everything[1])[-3:]
    part.docs[part.impacts < part.bounds[0]] = -1  # reading any of these fails
    assert not len(part.best(terms, weights, 3, 10**12)[0])
    with pytest.raises(ValueError):
        part.best(terms, weights, 3, 0)


def test_ids_of_any_kind_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "one two"), ("a", "two"), (None, "one")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "one three")], "item_id string, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in lexical.search(docs, items).orderBy("rank").collect()] == [("q", 1, None), ("q", 2, "a"), ("q", 3, "b")]
    assert lexical.search(docs.limit(0), items).count() == lexical.search(docs, items.limit(0)).count() == 0
