"""Best-fit packing of token sequences by minimum bin slack.

Only the lengths decide how full sequences can get, and there are at most ``capacity`` different
ones however many documents there are. So the packing is solved on the count of pieces of each
length: for one sequence at a time, a subset-sum table held in the bits of an integer finds the
fullest combination of the lengths that are left, starting from the longest, and that combination
is used as often as its lengths last. Pieces then take their places by their number among the
pieces of their length. Pieces as long as a sequence need no partner and get one where they are.

Nulls: a null text is an empty one, which still has its end token. Repeated rows are packed each.
An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roster_analytics.llm.tokenizer import encoder, read_vocabulary
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

ROWS_A_TASK = 100_000


def squeeze(tokens: np.ndarray) -> bytes:
    """Token ids compressed for the way between tasks: first all lowest bytes, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unsqueeze(data: bytes) -> bytes:
    """Little-endian unsigned 32-bit ids from :func:`squeeze`."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).tobytes()


def fullest(counts: Counter[int], capacity: int) -> list[int]:
    """Lengths, largest first, with the largest sum up to ``capacity`` that contains the longest length left."""
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []  # bit s of reach: some chosen lengths sum to s
    limit = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & limit
            left -= times
            times *= 2
    total, chosen = reach.bit_length() - 1, [longest]
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return sorted(chosen, reverse=True)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths of one sequence, number of such sequences), which use up all ``counts``."""
    left, patterns = Counter({k: v for k, v in counts.items() if v}), []
    while left:
        chosen = Counter(fullest(left, capacity))
        times = min(left[k] // n for k, n in chosen.items())
        patterns.append((sorted(chosen.elements(), reverse=True), times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return patterns


def cut(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids): token ids with ``end_id`` last, cut only where longer than ``capacity``.

    The first piece is the shorter one; :func:`unsqueeze` gives its ids.
    """
    data = read_vocabulary(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(data)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                doc, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encode(text or ""), end_id], dtype="<u4")
                    at, number = 0, 0
                    while at < len(tokens):
                        size = (len(tokens) - at - 1) % capacity + 1
                        doc.append(row), piece.append(number), start.append(at), length.append(size)
                        ids.append(squeeze(tokens[at : at + size]))
                        at, number = at + size, number + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, _with_id(docs, "piece int, start long, length long, ids binary"))


def _with_id(docs: DataFrame, columns: str) -> StructType:
    return StructType([docs.schema["doc_id"], *StructType.fromDDL(columns)])


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of all documents with the ``sequence_id`` they share and their ``offset`` in it.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    spark = docs.sparkSession
    pieces = stored(cut(docs, tokenizer, capacity, end_id), "pieces")
    full, pieces = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # fewer than `capacity` rows
    # Pieces of one length are numbered by several tasks if there are many of them.
    slices = {k: -(-n // ROWS_A_TASK) for k, n in counts.items()}
    of_length = F.element_at(F.lit([slices.get(k, 1) for k in range(1, capacity + 1)]), F.col("length").cast("int"))
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), of_length).cast("int"))
    sliced = pieces.groupBy("length", "_slice").count()
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.select("length", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))

    places, first_id = [], 0  # runs of piece numbers of a length that take the same offset in sequences one after another
    taken: Counter[int] = Counter()
    for lengths, times in pack_lengths(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], first_id, offset))
            taken[length] += times
            offset += length
        first_id += times
    starts: dict[int, list[tuple[int, int, int]]] = {}
    for length, number, sequence, offset in places:
        starts.setdefault(length, []).append((number, sequence, offset))

    numbered = pieces.join(F.broadcast(sliced), ["length", "_slice"]).withColumn(
        "_number", F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "ids")) - 1 + F.col("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {k: tuple(np.array(x) for x in zip(*v)) for k, v in starts.items()}
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, sequences, offsets = table[length]
                run = np.searchsorted(first, numbers[rows], side="right") - 1
                sequence[rows], offset[rows] = sequences[run] + numbers[rows] - first[run], offsets[run]
            yield of_sequence(batch, sequence, offset)

    def place_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield of_sequence(batch, batch.column("_number").to_numpy(), np.zeros(batch.num_rows, np.int64))

    def of_sequence(batch: pa.RecordBatch, sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
        ids = pa.array([unsqueeze(x.as_py()) for x in batch.column("ids")], pa.binary())
        columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length")]
        return pa.RecordBatch.from_arrays([*columns, ids, pa.array(sequence), pa.array(offset)], ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    placed = _with_id(docs, "piece int, start long, length long, ids binary, sequence_id long, offset long")
    alone = full.withColumn("_number", F.monotonically_increasing_id() + first_id)
    return numbered.select("doc_id", "piece", "start", "length", "ids", "_number").mapInArrow(place, placed).union(alone.mapInArrow(place_alone, placed))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    packed = pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
