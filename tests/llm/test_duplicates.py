"""SimHash groups and repeated passages against brute force, and fingerprints of edited texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from roster_analytics.llm import imatch, repeats, simhash
from roster_analytics.llm.common import ROW, keyed
from tests.llm.rows import make, odd_texts, prose


def slow_fingerprint(text: str) -> int:
    words = (text or "").encode().translate(simhash.LOWER).split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "RESIDENTS", 10)
    monkeypatch.setattr(simhash, "PAIRS", 50)
    texts = odd_texts()
    rng = random.Random(4)
    base = prose(rng, 300).split()
    for _ in range(60):  # a chain of edits links texts that are far apart
        base[rng.randrange(300)] = "edited"
        texts.append(" ".join(base))
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[k] ^ prints[j]).bit_count() <= 4) for k in range(len(texts))]
    rows = simhash.near_duplicates(keyed(make(spark, texts))).collect()
    assert {r[ROW]: r["fingerprint"] % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r[ROW]: r["component_id"] for r in rows} == {r[ROW]: r["component"] for r in rows} == dict(enumerate(group))
    kept = simhash.keep_one(make(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group)
    assert kept.columns == make(spark, texts).columns


def test_query_returns_the_documents_own_ids(spark, tmp_path):
    texts = ["one text", "one text", "another one", None, "", "one text", "a third"]
    ids = [50, 50, 90, None, 7, None, None]
    rows = [(i, t) for i, t in zip(ids, texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    prints = [slow_fingerprint(t) for t in texts]
    near = [[j for j in range(7) if (prints[k] ^ prints[j]).bit_count() <= 4] for k in range(7)]  # every group is linked directly
    wanted = [(ids[k], f"{prints[k]:016x}", min((ids[j] for j in near[k] if ids[j] is not None), default=None)) for k in range(7)]
    found = [tuple(r) for r in simhash.link_near_duplicates(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_trees_miss_no_near_value():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 16, 500).astype(np.uint16)
    tree = simhash.grow(values, 5)
    home = dict(zip(*simhash.visit(tree, values, 0)))
    seen = set(zip(*(x.tolist() for x in simhash.visit(tree, values, 1))))
    for a in range(500):
        for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 1):
            assert (a, home[b]) in seen


def slow_repeats(texts: list[str | None], length: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            string = data[k : k + length]
            if string in seen:
                gone[k : k + length] = [True] * length
            seen.add(string)
        edges = np.flatnonzero(np.diff([0, *gone, 0])).tolist()
        found.append((bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return found


@pytest.fixture
def tiny_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("crowd, part", [(repeats.CROWD, repeats.PART), (repeats.CROWD, 5), (1, 5)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, tiny_batches, crowd, part):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (crowd,))
    monkeypatch.setattr(repeats, "PART", part)
    texts = odd_texts(5)
    rng = random.Random(6)
    for _ in range(40):  # passages of about the least length, cut anywhere
        source = rng.choice([t for t in texts if t and 300 < len(t) < 2000])
        at = rng.randrange(len(source) - 130)
        texts.append(prose(rng, 8) + source[at : at + rng.randint(90, 130)] + prose(rng, 8))
    wanted = slow_repeats(texts, 100)
    rows = repeats.remove_repeats(make(spark, texts).repartition(6)).collect()
    found = {r["doc_id"]: (bytes(r["kept"]), [(s["low"], s["high"]) for s in r["removed"]]) for r in rows}
    assert found == dict(enumerate(wanted))


def test_rows_with_the_same_id_stay_apart(spark):
    long = prose(random.Random(8), 60)
    docs = make(spark, [long, "other " * 30, long, long, "short"], ids=[7, 7, 7, None, None])
    assert sorted(len(r["kept"]) for r in repeats.remove_repeats(docs).collect())[:3] == [0, 0, 5]
    assert simhash.keep_one(docs).count() == 3


def test_cut_characters_are_dropped(spark):
    passage = prose(random.Random(2), 40)
    rows = repeats.without_repeats(make(spark, [f"{passage}é", f"{passage}è end"])).collect()  # é and è share their first byte
    assert {r["text"] for r in rows} == {f"{passage}é", " end"}


def test_multikey_order_sorts_rows():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 3, (400, 5)).astype(np.uint64)
    assert words[repeats.multikey_order(words)].tolist() == sorted(words.tolist())


def test_fingerprints_survive_edits(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k:03d}" for k in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(200)] + [None, "", "rare only here", "rare only here"]
    terms = imatch.lexicon(make(spark, texts), least=0.01, most=0.5)
    prints = [imatch.fingerprint(t, terms) for t in texts]
    edited = [imatch.fingerprint(" ".join([*t.split()[:60], *texts[k - 1].split()[:20]]), terms) for k, t in enumerate(texts[1:200], 1)]
    near = [imatch.likeness(a, b) for a, b in zip(prints[1:], edited)]
    far = [imatch.likeness(a, b) for a, b in zip(prints[1:200], prints)]
    assert np.mean(near) > 3 * np.mean(far)
    assert prints[-1] == prints[-2] and set(prints[200]) == set(prints[201]) == {0}
    found = make(spark, texts).withColumn("print", imatch.fingerprint_column(terms)("text")).collect()
    assert [bytes.fromhex(r["print"]) for r in sorted(found, key=lambda r: r["doc_id"])] == prints


def test_lexicon_holds_every_term_of_the_band(spark):
    texts = [f"everywhere pair{k // 2} once{k}" for k in range(200)]
    terms = imatch.lexicon(make(spark, texts), least=0.01, most=0.5)
    assert terms == imatch.term_hashes(" ".join(f"pair{k}" for k in range(100))).tobytes()
    prints = [imatch.fingerprint(t, terms) for t in texts]
    assert prints[::2] == prints[1::2] and len(set(prints)) == 100


def test_empty_tables(spark):
    docs = make(spark, ["x"]).limit(0)
    assert simhash.keep_one(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert len(imatch.lexicon(docs)) == 0
