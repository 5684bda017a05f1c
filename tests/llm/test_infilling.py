"""Fill-in-the-middle examples against a plain Python version, over odd texts and the stored tables."""

from __future__ import annotations

import hashlib
import re

from roster_analytics.llm import infilling
from tests.llm.rows import make, odd_texts


def slow_example(doc_id: object, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_python(spark):
    # Made-up texts: marks in part and in whole, signs that a replacement could take for its own, and wide characters.
    texts = [*odd_texts(), "<P", "a <P> b", "x<S", "$1 \\1 ${a} \\", "😀😀 x😀" * 50, "\r\n \n" * 300, "a1" * 60_000, " " * 300_000]
    texts += ["one two, three"] * 100
    docs = make(spark, texts)
    rows = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored(infilling.F.col("infilling.output"), infilling.F.col("infilling.form"))).collect()
    assert len(rows) == len(texts) and {r["infilling"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r["infilling"]) == slow_example(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "") and r["size"] == "x"


def test_query_covers_odd_tables(spark, odd_dir):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = [(k, *slow_example(k, t)[:4], digest(slow_example(k, t)[4]), digest(t or "")) for k, t in docs]
    found = [tuple(r) for r in infilling.infill_documents(spark, odd_dir).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_ids_of_any_kind_and_empty_tables(spark):
    docs = spark.createDataFrame([("d1", "some text here"), (None, "some text here"), (None, None)], "doc_id string, text string")
    for r in infilling.fill_in_middle(docs).collect():
        assert tuple(r["infilling"]) == slow_example(r["doc_id"], r["text"])
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
