"""Removal of repeated passages by a distributed suffix array.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier in the corpus.
Suffixes start only where the content chooses: at the bytes whose next ``GRAM`` bytes have the
smallest hash of some window. Every string of ``length`` bytes holds such a start, at the same
place wherever it occurs, so no repeat is missed although most suffixes are never made.

1. Suffixes with the same surroundings as an earlier one repeat it as a whole. This settles all but
   the ends of repeated passages, and suffixes whose first bytes occur once drop out.
2. The rest get their text. Sampled splitters range-partition them by their leading bytes; each
   range sorts its suffixes part by part, and the text before them, by multikey quicksort, and
   neighbours that share enough bytes to both sides repeat each other. Equal leading bytes share a range, so nothing
   is left to compare across boundaries.
3. Leading bytes with very many different surroundings would fill one range. Their strings are
   compared by digest in an aggregation instead, which spreads any number of them.

Nulls: a null text is an empty one. Repeated rows are documents of their own, and all but the first
lose their text if it has ``length`` bytes. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.llm.common import ROW, keyed
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

GRAM = 32
CROWD = 100_000  # different surroundings of the same leading bytes that one range may sort
PART = 30_000  # suffixes that a task sorts at once, or all with the same leading bytes


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from each place on; ``size`` is a power of two."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    half = 1
    while half < size:
        hashes = hashes[:-half] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[half:]
        hashes ^= hashes >> np.uint64(31)
        half *= 2
    return hashes


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def chosen_starts(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts that the content of one document chooses, hash of the GRAM bytes there, and of all bytes around."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    width = length - GRAM + 1
    grams = window_hashes(data, GRAM)
    least = smallest(grams, width)
    edge = np.zeros(width - 1, np.uint64)
    starts = np.flatnonzero(~smallest(~np.concatenate([edge, least, edge]), width) == grams)
    low, high = np.maximum(starts - width + 1, 0), np.minimum(starts + length, len(data))
    size = 1 << (length.bit_length() - 1)
    wide = window_hashes(data, size)
    around = (high - low).astype(np.uint64) * np.uint64(512) + (starts - low).astype(np.uint64)
    for place in (low, np.clip((low + high - size) // 2, low, high - size), high - size):
        around = (around ^ wide[place]) * np.uint64(0xD6E8FEB86659FD93)
        around ^= around >> np.uint64(32)
    return starts, grams[starts], around


def multikey_order(words: np.ndarray) -> np.ndarray:
    """Order of the rows of ``words`` (big-endian words of text): each pass sorts the rows still tied by their next word."""
    order, run = np.arange(len(words)), np.zeros(len(words), np.int64)
    tied = np.arange(len(words))  # places in the order whose row equals a neighbour so far
    for depth in range(words.shape[1]):
        if not len(tied):
            break
        rows = order[tied]
        by = np.lexsort((words[rows, depth], run[tied]))
        order[tied] = rows = rows[by]
        word, group = words[rows, depth], run[tied]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        run[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        alone = fresh & np.append(fresh[1:], True)
        tied = tied[~alone]
    return order


def shared_prefixes(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of the rows of a byte matrix, and how many bytes each shares with the one before it."""
    padded = np.zeros((len(texts), -(-texts.shape[1] // 8) * 8), np.uint8)
    padded[:, : texts.shape[1]] = texts
    order = multikey_order(padded.view(">u8").astype(np.uint64))
    same = np.zeros((len(texts), texts.shape[1] + 1), bool)
    same[1:, :-1] = texts[order[1:]] == texts[order[:-1]]
    return order, same.argmin(axis=1)


def repeated_around(left: np.ndarray, right: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte, relative to its start, that each suffix repeats from an earlier row; (0, 0) if none.

    Rows are in corpus order. ``right`` holds the bytes from the start on and ``left`` those before
    it, nearest first; ``after`` and ``before`` are their true lengths.
    """
    order_r, lcp_r = shared_prefixes(right)
    order_l, lcp_l = shared_prefixes(left)
    low, high = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
    class_r, class_l = np.empty(len(right), np.int64), np.empty(len(right), np.int64)
    for back in range(left.shape[1] + 1):  # strings that start `back` bytes before the suffix
        class_r[order_r] = np.cumsum(lcp_r < length - back)
        class_l[order_l] = np.cumsum(lcp_l < back)
        whole = np.flatnonzero((before >= back) & (after >= length - back))
        _, first = np.unique(class_r[whole] * (len(right) + 1) + class_l[whole], return_index=True)
        again = np.ones(len(whole), bool)
        again[first] = False
        rows = whole[again]
        low[rows] = -back
        high[rows] = np.maximum(high[rows], length - back)
    return low, high


def _unpacked(value: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value), np.uint8)


def repeated_spans(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(row id, low, high): stretches of repeated bytes in ``texts`` (row id, packed), which may overlap."""
    width = length - GRAM + 1

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                found = [chosen_starts(_unpacked(t.as_py()), length) for t in part.column(1)]
                rows = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                starts, grams, around = (np.concatenate([f[k] for f in found]) for k in range(3))
                # Repeats within these documents are settled here and spread over all tasks, so that
                # a passage that very many documents share does not meet in one.
                order = np.lexsort((starts, rows, around, grams))
                seen = np.zeros(len(order), bool)
                seen[order[1:]] = (grams[order[1:]] == grams[order[:-1]]) & (around[order[1:]] == around[order[:-1]])
                grams[seen] = (rows[seen].astype(np.uint64) << np.uint64(32)) + starts[seen].astype(np.uint64)
                around[seen] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), pa.array(rows), pa.array(starts.astype(np.int32)), pa.array(seen)],
                    ["gram", "around", ROW, "start", "seen"])

    suffixes = texts.mapInArrow(start, f"gram long, around long, {ROW} long, start int, seen boolean")
    alike = Window.partitionBy("gram")
    in_order = alike.orderBy("seen", "around", ROW, "start")
    known = F.col("seen") | F.coalesce(~F.lag("seen").over(in_order) & (F.lag("around").over(in_order) == F.col("around")), F.lit(False))
    marks = (
        suffixes.withColumn("known", known)
        .withColumn("kinds", F.sum(F.when(F.col("known"), 0).otherwise(1)).over(alike))
        .where("known or kinds > 1")
        .select(ROW, "start", "known", (F.col("kinds") > crowd).alias("crowded"))
    )
    marks = stored(marks, "repeated-starts")
    open_starts = marks.where("not known").groupBy(ROW).agg(F.collect_list(F.struct("start", "crowded")).alias("starts"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed, starts in zip(*(batch.column(k) for k in range(3))):
                data = zstandard.decompress(packed.as_py())
                own = sorted((s["start"], s["crowded"]) for s in starts.as_py())
                text = [data[max(0, at - width + 1) : at + length] for at, _ in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.as_py()] * len(own), pa.int64()), pa.array([at for at, _ in own], pa.int32()), pa.array([c for _, c in own], pa.bool_()),
                     pa.array([data[at : at + GRAM] for at, _ in own], pa.binary()), pa.array(text, pa.binary())],
                    [ROW, "start", "crowded", "lead", "around"])

    around = texts.join(open_starts, ROW).mapInArrow(surround, f"{ROW} long, start int, crowded boolean, lead binary, around binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Suffixes come in the order of their leading bytes, so a part may end wherever these change.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and sum(b.num_rows for b in held) >= PART and batch.num_rows:
                table = pa.Table.from_batches(held)
                cut = pc.index(table.column("lead"), table.column("lead")[-1]).as_py()
                if cut:
                    yield compared(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
            held.append(batch)
        table = pa.Table.from_batches(held) if held else None
        if table is not None and table.num_rows:
            yield compared(table)

    def compared(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([(ROW, "ascending"), ("start", "ascending")])
        starts = table.column("start").to_numpy()
        before = np.minimum(starts, width - 1)
        left, right = np.zeros((len(starts), width - 1), np.uint8), np.zeros((len(starts), length), np.uint8)
        after = np.empty(len(starts), np.int64)
        for k, (text, back) in enumerate(zip(table.column("around").to_pylist(), before.tolist())):
            data = np.frombuffer(text, np.uint8)
            after[k] = len(data) - back
            left[k, :back], right[k, : after[k]] = data[:back][::-1], data[back:]
        low, high = repeated_around(left, right, before, after, length)
        hit = high > low
        return pa.RecordBatch.from_arrays(
            [table.column(ROW).to_numpy()[hit], (starts + low)[hit].astype(np.int32), (starts + high)[hit].astype(np.int32)], [ROW, "low", "high"])

    span = f"{ROW} long, low int, high int"
    ends = around.where("not crowded").drop("crowded").repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(compare, span)
    whole = marks.where("known").select(ROW, F.greatest(F.col("start") - width + 1, F.lit(0)).alias("low"), (F.col("start") + length).alias("high"))
    spans = whole.union(ends)
    if marks.where("crowded").limit(1).count():
        spans = spans.union(_repeated_in_crowds(around.where("crowded"), length, width))
    return spans


def _repeated_in_crowds(around: DataFrame, length: int, width: int) -> DataFrame:
    """Repeated strings among suffixes whose leading bytes have very many surroundings: the first of each digest is new."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, text in zip(batch.column(ROW).to_pylist(), batch.column("start").to_pylist(), batch.column("around").to_pylist()):
                low = start - min(start, width - 1)
                places = range(len(text) - length + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([blake2b(text[k : k + length], digest_size=16).digest() for k in places], pa.binary()),
                     pa.array([row] * len(places), pa.int64()), pa.array([low + k for k in places], pa.int32())], ["digest", ROW, "low"])

    strings = around.mapInArrow(digest, f"digest binary, {ROW} long, low int")
    first = strings.groupBy("digest").agg(F.min(F.struct(ROW, "low")).alias("first"))
    return strings.join(first, "digest").where(F.struct(ROW, "low") > F.col("first")).select(ROW, "low", (F.col("low") + length).alias("high"))


def _stripped(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` without ``text`` but with the struct ``_found``: kept and removed, as :func:`remove_repeats` gives them."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t.as_py() or b"", 3) for t in texts.cast(pa.binary())], pa.binary())

    @F.arrow_udf("kept binary, removed array<struct<low: int, high: int>>")
    def strip(packed: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed = [], []
        for value, own in zip(packed, spans):
            data, parts, gone, at = zstandard.decompress(value.as_py()), [], [], 0
            for low, high in sorted((s["low"], min(s["high"], len(data))) for s in own.as_py() or ()):
                if gone and low <= gone[-1]["high"]:
                    gone[-1]["high"] = max(gone[-1]["high"], high)
                else:
                    gone.append({"low": low, "high": high})
            for stretch in gone:
                parts.append(data[at : stretch["low"]])
                at = stretch["high"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
        kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    docs = keyed(docs).withColumn("_packed", pack("text"))
    spans = repeated_spans(docs.select(ROW, "_packed"), length).groupBy(ROW).agg(F.collect_list(F.struct("low", "high")).alias("_spans"))
    # Texts travel compressed.
    found = docs.drop("text").join(spans, ROW, "left").withColumn("_found", strip("_packed", "_spans"))
    return found.select(*(c for c in docs.columns if c not in {"text", "_packed", ROW}), "_found")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with kept (the remaining bytes) and removed (start and end of each removed stretch of bytes).

    They take the place of ``text`` and of columns that have these names.
    """
    return _stripped(docs.drop("kept", "removed"), length).select(*(c for c in docs.columns if c not in {"text", "kept", "removed"}), "_found.*")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; characters that a cut splits go too."""

    @F.arrow_udf("string")
    def readable(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    columns = [readable("_found.kept").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return _stripped(docs, length).select(*columns)


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occur earlier are removed."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["high"] - s["low"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
