"""Mixing, sharding and packing against counts made by hand."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np

from roster_analytics.llm import mixing, packing, sharding
from tests.llm.rows import make, odd_texts, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(900)]
    sources = [None if k % 9 == 0 else "abc"[min(2, k % 9 // 3)] for k in range(900)]
    docs = make(spark, texts, sources=sources)
    rows = mixing.plan_mix(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r["copies"] <= 3
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == np.float64(sum(size.values())).item() or abs(sum(target.values()) - sum(size.values())) < 1e-6
    for source in size:
        assert target[source] <= 3 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) < 0.02 * target[source]
    assert abs(target["a"] / target["b"] - 5 / 2) < 1e-9 or target["a"] == 3 * size["a"]
    assert sorted(r["copies"] for r in rows) == sorted(r["copies"] for r in mixing.plan_mix(docs.repartition(5)).collect())
    copies = {r["doc_id"]: r["copies"] for r in rows}
    mixed = Counter(r["doc_id"] for r in mixing.mix_sources(docs).select("doc_id").collect())
    assert mixed == Counter({k: n for k, n in copies.items() if n})


def test_mix_keeps_rows_with_the_same_id_apart(spark):
    texts = [f"{'word ' * (1 + k % 7)}{k}" for k in range(300)]
    docs = make(spark, texts, ids=[None if k % 3 else 7 for k in range(300)], sources=["abc"[k // 100] for k in range(300)])
    rows = mixing.plan_mix(docs).collect()
    assert Counter((r["source"], r["size"]) for r in rows) == Counter(("abc"[k // 100], 2 + k % 7) for k in range(300))
    mixed = Counter(r["source"] for r in mixing.mix_sources(docs).collect())
    assert mixed == sum((Counter({r["source"]: r["copies"]}) for r in rows), Counter())


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 3.0).collect()}
    assert found["a"] == 30 and abs(found["b"] - 1980 * 2 / 3) < 1e-9 and abs(found[None] - 1980 / 3) < 1e-9


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = [prose(random.Random(k), 3 + k % 50) for k in range(600)] + ["copy of one text"] * 20 + [None, "", ""]
    rows = sharding.shard(make(spark, texts), tolerance=0.02).collect()
    assert len(rows) == len(texts)
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert r["size"] == len((r["text"] or "").encode()) + 1
    assert max(size.values()) - min(size.values()) < 0.08 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in rows if r["text"] == "copy of one text"}) == 1


def test_one_text_that_fills_the_table_is_spread(spark):
    size = Counter(r["shard"] for r in sharding.shard(make(spark, ["the same"] * 800)).collect())
    assert len(size) == 8 and max(size.values()) - min(size.values()) <= 4
    size = Counter(r["shard"] for r in sharding.shard(make(spark, ["the same"] * 800, ids=[7] * 800)).collect())
    assert len(size) == 8 and max(size.values()) - min(size.values()) <= 4


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        found = packing.fullest(Counter(lengths), 40)
        assert not Counter(found) - Counter(lengths) and max(lengths) in found
        rest = sorted(lengths)[:-1]
        sums = {0}
        for x in rest:
            sums |= {s + x for s in sums}
        assert sum(found) == max(lengths) + max(s for s in sums if s + max(lengths) <= 40)


def test_packing_gives_back_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_A_TASK", 7)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [*odd_texts(), "a" + "\n" * 1_000_000 + "b", " " * 150_000]
    pieces = defaultdict(list)
    bins = defaultdict(list)
    for r in packing.pack(make(spark, texts), TOKENIZER, capacity=64).collect():
        pieces[r["doc_id"]].append(r)
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        own = sorted(pieces[k], key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] == 64 for r in own[1:])
    for places in bins.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places)])[:-1].tolist() and sum(p[1] for p in places) <= 64
    tokens = sum(r["length"] for own in pieces.values() for r in own)
    assert len(bins) <= 1.02 * tokens / 64 + 1


def test_empty_tables(spark):
    docs = make(spark, ["x"]).limit(0)
    assert mixing.mix_sources(docs).count() == 0
    assert sharding.shard(docs).count() == 0
    assert packing.pack(docs, TOKENIZER).count() == 0
