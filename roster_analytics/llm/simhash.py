"""Near-duplicates by SimHash fingerprints, linked through vantage-point trees.

A fingerprint has 64 bits, by majority over the hashes of a document's word shingles. Two
fingerprints that differ in at most d bits differ in at most d // 4 bits in one of their four
16-bit parts. So each part has a vantage-point tree: every node splits fingerprints by their
Hamming distance to its vantage point, and a fingerprint visits, besides its own leaf, each leaf
that the triangle bounds cannot rule out. Leaves are the shards of one exchange; in each, visitors
meet residents whose part is near enough, and the whole fingerprints are compared.

Trees are shaped by a bounded sample, which only affects how even the shards are. Equal
fingerprints travel as one, and a shard returns a spanning forest of its links, not all pairs.

Nulls: a null text has no words and so fingerprint zero, as has an empty one; both are linked like
any other. Repeated rows stay separate documents. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roster_analytics.llm.common import ROW, keyed
from roster_analytics.operators.graph import connected_components
from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PARTS = 4
SAMPLE = 20_000  # fingerprints that shape the trees
RESIDENTS = 30_000  # fingerprints wanted in a leaf
PAIRS = 2_000_000  # candidate pairs compared at once


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half the XXH64 hashes (seed 42) of the word shingles."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - size + 1
    for low in range(0, total, 1 << 16):
        high = min(total, low + (1 << 16))
        spans = zip(starts[low:high].tolist(), (ends[low + size - 1 : high + size - 1] - 1).tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8", high - low)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(row id, doc_id, fingerprint) of ``docs``; the fingerprint's bits are those of a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], [ROW, "doc_id", "fingerprint"])

    kind = StructType([StructField(ROW, LongType()), docs.schema["doc_id"], StructField("fingerprint", LongType())])
    return docs.select(ROW, "doc_id", "text").mapInArrow(run, kind)


def _parts(prints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(prints).view(np.uint16).reshape(-1, PARTS)


def grow(parts: np.ndarray, depth: int) -> np.ndarray:
    """A complete tree over 16-bit values: (vantage point, radius) of node k, whose children are 2k+1 and 2k+2."""
    nodes = np.zeros(((1 << depth) - 1, 2), np.int64)
    held = {0: parts}
    for node in range(len(nodes)):
        own = held.pop(node)
        if len(own):
            # Of a few candidates, the point whose distances spread most prunes best.
            tries = own[np.linspace(0, len(own) - 1, 16).astype(int)]
            far = np.bitwise_count(own[None, :] ^ tries[:, None]).astype(np.int64)
            best = int(far.var(axis=1).argmax())
            nodes[node] = tries[best], int(np.median(far[best]))
            inside = far[best] <= nodes[node][1]
        else:
            inside = np.zeros(0, bool)
        held[2 * node + 1], held[2 * node + 2] = own[inside], own[~inside]
    return nodes


def visit(nodes: np.ndarray, parts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, node) for every leaf that may hold a value within ``reach`` of the row's; reach 0 gives its own leaf."""
    rows, at = np.arange(len(parts)), np.zeros(len(parts), np.int64)
    while len(at) and at[0] < len(nodes):
        far = np.bitwise_count(parts[rows] ^ nodes[at, 0].astype(np.uint16)).astype(np.int64)
        near, beyond = far - reach <= nodes[at, 1], far + reach > nodes[at, 1]
        rows = np.concatenate([rows[near], rows[beyond]])
        at = np.concatenate([2 * at[near] + 1, 2 * at[beyond] + 2])
    return rows, at


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each item's smallest known partner) after the links a-b."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_links = low != high
        if not open_links.any():
            return root
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, high[open_links], low[open_links])
        while (root != root[root]).any():
            root = root[root]


def links_in(prints: np.ndarray, resident: np.ndarray, part: int, reach: int, bits: int) -> np.ndarray:
    """For each fingerprint of a shard, the index of a linked one that stands for its group (or its own)."""
    root, values = np.arange(len(prints)), _parts(prints)[:, part]
    home = np.flatnonzero(resident)
    home = home[np.argsort(values[home], kind="stable")]
    held = values[home]
    masks = [0]
    for _ in range(reach):
        masks = sorted({m ^ (1 << b) for m in masks for b in range(16)} | set(masks))
    for mask in masks:
        sought = values ^ np.uint16(mask)
        first = np.searchsorted(held, sought, "left")
        sizes = np.searchsorted(held, sought, "right") - first
        upto = np.cumsum(sizes)
        for low in range(0, int(upto[-1]), PAIRS):  # candidate pairs low to high, in the order of visitors
            high = min(low + PAIRS, int(upto[-1]))
            rows = np.arange(np.searchsorted(upto, low, "right"), np.searchsorted(upto, high - 1, "right") + 1)
            a = np.repeat(rows, np.minimum(upto[rows], high) - np.maximum(upto[rows] - sizes[rows], low))
            b = home[first[a] + np.arange(low, high) - (upto[a] - sizes[a])]
            near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= bits)
            root = merge(root, a[near], b[near])
    return root


def link(prints: DataFrame, bits: int) -> DataFrame:
    """(src, dst): a spanning forest, per shard, of the links between ``prints`` (fingerprint, first), by ``first``."""
    reach = bits // PARTS
    total = prints.count()
    share = min(1.0, 2 * SAMPLE / max(total, 1))
    sample = np.array([r[0] for r in prints.select("fingerprint").sample(share, 7).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    depth = max(1, int(np.ceil(np.log2(max(total, 1) / RESIDENTS + 1))) + 1)
    trees = [grow(_parts(sample)[:, k], min(depth, 14)) for k in range(PARTS)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for k, tree in enumerate(trees):
                own = _parts(values.view(np.uint64))[:, k]
                home = np.empty(len(own), np.int64)
                rows, leaf = visit(tree, own, 0)
                home[rows] = leaf
                rows, leaf = visit(tree, own, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * PARTS + k), pa.array(values[rows]), pa.array(first[rows]), pa.array(home[rows] == leaf)],
                    ["shard", "fingerprint", "first", "resident"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        first = shard["first"].to_numpy()
        root = links_in(shard["fingerprint"].to_numpy().view(np.uint64), shard["resident"].to_numpy(), int(shard["shard"].iloc[0]) % PARTS, reach, bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"src": first[linked], "dst": first[root[linked]]})

    sent = prints.select("fingerprint", "first").mapInArrow(send, "shard long, fingerprint long, first long, resident boolean")
    return sent.groupBy("shard").applyInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """(row id, doc_id, fingerprint, component, component_id) of ``docs`` as :func:`keyed` returns them.

    ``component`` is the smallest row id that can be reached over fingerprints at most ``bits`` bits
    apart, ``component_id`` the smallest ``doc_id``; it is null only where the whole group has no id.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(marks.groupBy("fingerprint").agg(F.min(ROW).alias("first"), F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(stored(link(prints, bits), "fingerprint-links")).withColumnRenamed("node", "first")
    linked = prints.join(groups, "first")
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = linked.join(least, "component").select("fingerprint", "component", "component_id")
    alone = prints.join(groups, "first", "left_anti").select("fingerprint", F.col("first").alias("component"), F.col("least_id").alias("component_id"))
    return marks.join(named.union(alone), "fingerprint")


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each linked group, the row with the smallest id stays."""
    docs = keyed(docs)
    kept = near_duplicates(docs, **options).where(F.col(ROW) == F.col("component")).select(ROW)
    return docs.join(kept, ROW, "left_semi").drop(ROW)


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id in its group of near-duplicates."""
    found = near_duplicates(keyed(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
