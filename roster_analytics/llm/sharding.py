"""Sharding by histogram sort: shards of near equal bytes in the order of a content key.

The key is the hash of the text followed by that of the document's own number, as hexadecimal text.
Rounds of one aggregation each count the exact bytes below candidate boundaries; cells that hold a
shard boundary are divided again until the boundaries are within the tolerance. Then the documents
move once, in key order, and any number of tasks gives them their slots. Equal texts are neighbours, so a group of copies stays in one shard
unless the group itself is larger than the tolerance allows.

Nulls: a null text counts no bytes. Every document also counts one byte, so empty texts spread too.
Repeated rows stay separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.common import ROW, keyed, positions
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

DIGITS = 3  # 4,096 candidate boundaries for each cell that a round divides


def _cells(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[str, int]]:
    """Cells (first key, bytes) in key order, fine enough to cut ``shards`` equal shards."""
    settled: list[tuple[str, int]] = []
    length, total = DIGITS, 0
    open_keys = keys
    while True:
        counted = open_keys.groupBy(F.substring("_key", 1, length).alias("cell")).agg(F.sum("_size"), F.count("*")).collect()
        fresh = {r[0] for r in counted if len(r[0]) == length and r[2] > 1}
        cells = sorted([*settled, *((r[0], r[1]) for r in counted)])
        total = total or sum(size for _, size in cells)
        slack, below, divide = tolerance * total / shards, 0, set()
        for cell, size in cells:
            next_cut = (int((below + slack) * shards / total) + 1) * total / shards
            if cell in fresh and next_cut < min(below + size - slack, total):
                divide.add(cell)
            below += size
        if not divide:
            return cells
        settled = [c for c in cells if c[0] not in divide]
        open_keys = keys.where(F.substring("_key", 1, length).isin(list(divide)))
        length += DIGITS


def shard(docs: DataFrame, shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """``docs`` with size (UTF-8 bytes plus 1), shard (from 0) and slot (gapless from 0 in its shard).

    They replace columns of these names. Boundaries miss equal bytes by at most ``tolerance`` of a
    shard, or by one document.
    """
    docs = keyed(docs.drop("size", "shard", "slot"))
    key = F.concat(F.lpad(F.hex(F.xxhash64("text")), 16, "0"), F.lpad(F.hex(F.xxhash64(ROW)), 16, "0"))
    sized = docs.withColumns({"size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"), "_key": key})
    cells = _cells(stored(sized.select("_key", F.col("size").alias("_size")), "shard-keys"), shards, tolerance)
    total, below, cuts = sum(size for _, size in cells), 0, []  # first key of each shard but the first
    for first, size in cells:
        cuts += [first] * (min(shards - 1, int((below + size / 2) * shards / total)) - len(cuts))
        below += size

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(cuts, key) for key in keys], dtype="int32")

    return positions(sized.withColumn("shard", shard_of("_key")), ["_key"], within=["shard"], name="slot").drop("_key", ROW)


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shards of ``docs`` as one folder ``shard=N`` each, under a path that must not exist yet."""
    shard(docs, **options).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document when all of them go to eight shards of near equal bytes."""
    placed = shard(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
