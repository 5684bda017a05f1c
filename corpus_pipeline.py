"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and gives a DataFrame that is stored before the next one
reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm import language, mixing, packing, repeats, simhash
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.keep_known(docs, language.learn(docs)).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles link at four bits."""
    return simhash.keep_one(docs, shingle=4, bits=4).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that an earlier one has."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents' pieces with their places in sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
