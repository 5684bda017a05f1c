"""Whole queries over odd rows against plain Python: every document once, with its own id, size and digest."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from roster_analytics.llm import mixing, sharding
from tests.llm.rows import make, odd_texts


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("documents")
    texts = odd_texts(12) + ["one of many copies"] * 150
    ids = [k if k % 10 else 1000 for k in range(len(texts))]  # an id that many rows share
    make(spark, texts, ids=ids).write.parquet(str(folder / "documents.parquet"))
    return str(folder), list(zip(ids, texts))


def test_shards_hold_every_document_once(spark, stored):
    folder, docs = stored
    rows = sharding.shard_documents(spark, folder).collect()
    data = [(i, (t or "").encode()) for i, t in docs]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter((i, len(d) + 1, zlib.crc32(d)) for i, d in data)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(8)) and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_mix_reports_every_document_once(spark, stored):
    folder, docs = stored
    rows = mixing.mix_documents(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, len((t or "").split())) for i, t in docs)
    assert all(r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"] if r["size"] else r["taken"] == 0 for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_documents(spark, folder).collect()), key=str)
