"""Language, toxicity, token counts and vector search: held-out accuracy, an exact tokenizer, and brute force."""

from __future__ import annotations

import os
import random

import numpy as np

from roster_analytics.llm import language, neighbours, token_counts, toxicity
from tests.llm.rows import make, odd_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_language_of_unseen_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.identify(docs.where(language.held_out()), language.learn(docs.where(~language.held_out()))).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in found) and np.mean([r["rejected"] for r in found]) < 0.05


def test_language_of_odd_texts(spark):
    docs = make(spark, [*odd_texts(), "½ ² Ⅷ", "½a"])
    found = language.identify(docs, language.learn(docs)).collect()
    for r in found:
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_toxic_words_are_learnt_through_the_chain(spark):
    rng = random.Random(1)
    plain = [f"word{k}" for k in range(300)]
    texts, labels = [], []
    for k in range(600):  # made-up labels: "vile" marks toxic texts, which are all of low quality
        toxic, low = k % 10 == 0, k % 10 < 3
        texts.append(" ".join(rng.choices(plain, k=40) + ["vile"] * toxic + ["spam"] * low))
        if k % 3:
            labels.append((k, int(not low), int(toxic)))
    labels += [(None, 1, 1), (5, None, 0), (10**9, 1, 1)]
    docs = make(spark, [*texts, None, ""])
    categories = ["quality", "toxic"]
    models = toxicity.learn_chain(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), categories)
    rows = {r["doc_id"]: r for r in toxicity.score(docs, models, categories).collect()}
    assert len(models[1]) == len(models[0]) + 1
    assert all((rows[k]["p_toxic"] > 0.5) == (k % 10 == 0) for k in range(0, 600, 3))
    assert rows[600]["p_toxic"] == rows[601]["p_toxic"] < 0.5


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.Unigram(list(token_counts.read_pieces(MODEL)), 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [*odd_texts(), " lead", "  two  spaces ", "😀😀 x😀", "▁▁a▁b", "tab\tx <s> <0x0A>", "a" * 500]
    rows = token_counts.count_tokens(make(spark, texts), MODEL).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {k: len(tokenizer.encode(t or "").ids) for k, t in enumerate(texts)}


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 16)) * rng.uniform(0.5, 1, (900, 1))
    points[100:160] = points[100]  # copies: ties go to the smaller id
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, []), (2100, [1.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 900, 20):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        hits += len({int(b) for b in best} & {v for v, _ in found[query]})
        assert all(abs(scores[v] - s) < 1e-9 for v, s in found[query])
        assert found[query] == sorted(found[query], key=lambda x: (-x[1], x[0])) and len(found[query]) == 10
    assert set(found) == set(range(0, 900, 20)) and hits >= 0.9 * 450


def test_every_query_gets_all_it_can(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    monkeypatch.setattr(neighbours, "ASKED", 4)
    points = np.concatenate([np.eye(8), -np.eye(8)])  # at right angles or opposite to each other
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(vectors, vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: [int(v) for v in np.lexsort((np.arange(16), -(points @ points[q]))) if v != q] for q in range(16)}


def test_no_task_compares_all_queries(spark, monkeypatch, tmp_path):
    compare = neighbours.best_in_cells

    def noted(residents, visitors, k):
        (tmp_path / f"{visitors['query_id'].nunique()}-{len(residents)}-{np.random.default_rng().integers(1 << 60)}").touch()
        return compare(residents, visitors, k)

    monkeypatch.setattr(neighbours, "ASKED", 50)
    monkeypatch.setattr(neighbours, "best_in_cells", noted)
    points = np.random.default_rng(6).normal(size=(400, 8))
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, vectors, k=5).count() == 2000
    asked = [int(f.name.split("-")[0]) for f in tmp_path.iterdir()]
    assert asked and max(asked) < 100


def test_one_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 16))
    points[7] *= 10_000
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found: dict[int, set] = {q: set() for q in range(0, 900, 20)}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert {len(v) for v in found.values()} == {10}
    hits = sum(len(found[q] & set([int(v) for v in np.argsort(-(points @ points[q])) if v != q][:10])) for q in found)
    assert hits >= 0.9 * 450


def test_empty_tables(spark):
    docs = make(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    assert language.identify(docs, language.learn(docs)).count() == 0
    assert token_counts.count_tokens(docs, MODEL).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.learn_chain(docs, labels, ["toxic"]), ["toxic"]).count() == 0
