"""The corpus pipeline over the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        before = docs.count()
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns
        counts.append((before, docs.count()))
    assert all(after > 0.85 * before for before, after in counts)
    packed = corpus_pipeline.packed(spark, corpus_pipeline.mixed(spark, docs, odd_dir), odd_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_stages_bear_any_columns_and_text_ids(spark, odd_dir):
    clashing = ["score", "rejected", "lang_pred", "kept", "removed", "size", "shard", "slot", "fingerprint", "position", "copies"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(300)
    docs = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id")).withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in clashing})
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns
        assert not docs.where(" or ".join(f"not {c} <=> concat('{c} of ', doc_id)" for c in clashing)).count()
    assert {r["doc_id"] for r in corpus_pipeline.packed(spark, docs, odd_dir).collect()} == {r["doc_id"] for r in docs.collect()}
