"""Document fingerprints by I-Match over randomised lexicon subsets.

The lexicon holds the terms whose document frequency lies in a band: neither names and typing
errors, which one edit changes, nor words that every text has. A document's distinct lexicon terms
are sorted, and each of many random subsets of the lexicon hashes those it holds to one byte. The
subsets come in levels, each half as dense as the last, so that for short and long texts alike some
subsets hold just a few of the terms; these survive an edit elsewhere in the text.

Nulls: a null text is an empty one; its fingerprint is all zeros. A text without lexicon terms is
fingerprinted by all its terms. Equal texts have equal fingerprints. An empty table has an empty lexicon.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERM = re.compile(r"[^\W_]+")
LEVELS, SUBSETS = 10, 24  # level k keeps a term with probability 2 ** -(k + 1) in each of its subsets
MIX = np.uint64(0x9E3779B97F4A7C15)
SALTS = np.array([xxhash.xxh64_intdigest(b"subset %d" % k) | 1 for k in range(LEVELS * SUBSETS)], np.uint64)
SPARSE = np.repeat(np.uint64(64) - np.arange(1, LEVELS + 1, dtype=np.uint64), SUBSETS)


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct terms of ``text`` in lower case."""
    terms = set(TERM.findall((text or "").lower()))
    return np.sort(np.fromiter((xxhash.xxh64_intdigest(t) for t in terms), np.uint64, len(terms)))


def lexicon(docs: DataFrame, least: float = 0.002, most: float = 0.1) -> bytes:
    """Sorted 64-bit hashes of the terms found in ``least`` to ``most`` of all documents.

    A term fills at least ``least`` of the documents, so there are at most (mean distinct terms of
    a document) / ``least`` of them, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.fromiter(counts.keys(), np.uint64, len(counts)).view(np.int64)), pa.array(list(counts.values()), pa.int64())], ["term", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(term_hashes(text.as_py()).tolist())
                if len(counts) > 500_000:
                    yield flush()
        yield flush()

    total = docs.count()
    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = found.where((F.col("n") >= max(least * total, 1)) & (F.col("n") <= max(most * total, 1))).select("term").toPandas()
    return np.sort(rows["term"].to_numpy(np.int64).view(np.uint64)).tobytes()


def shares(hashes: np.ndarray) -> np.ndarray:
    """What each term adds to the hash of each subset: 0 where the subset leaves the term out."""
    mixed = hashes[:, None] * SALTS
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    return np.where(mixed >> SPARSE == 0, (hashes[:, None] >> np.uint64(8)) * MIX | np.uint64(1), np.uint64(0))


@lru_cache(maxsize=1)
def _known_shares(terms: bytes) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(terms, np.uint64)
    return hashes, shares(hashes)


def fingerprint(text: str | None, terms: bytes) -> bytes:
    """One byte for each lexicon subset, 0 if the text has none of its terms."""
    own, (hashes, known) = term_hashes(text), _known_shares(terms)
    place = np.searchsorted(hashes, own)
    place = place[np.take(hashes, place, mode="clip") == own] if len(hashes) else place[:0]
    if len(place):
        sums = known[place].sum(axis=0, dtype=np.uint64)
    else:
        sums = sum((shares(own[k : k + 1000]).sum(axis=0, dtype=np.uint64) for k in range(0, len(own), 1000)), np.zeros(len(SALTS), np.uint64))
    sums ^= sums >> np.uint64(29)
    return np.where(sums == 0, 0, sums * MIX % np.uint64(255) + np.uint64(1)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal bytes, 0 to 1, over the subsets that either text fills.

    Only levels count where both leave half of the subsets empty, if there are any such subsets in use.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(v, np.uint8).reshape(LEVELS, SUBSETS) for v in (a, b))
    used = (x > 0) | (y > 0)
    sparse = used & (np.maximum((x > 0).sum(axis=1), (y > 0).sum(axis=1)) <= SUBSETS // 2)[:, None]
    voting = sparse if sparse.any() else used
    return float((x == y)[voting].mean())


def fingerprint_column(terms: bytes):
    """A function from a text column to its fingerprint as hexadecimal text."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), terms).hex() for t in texts], pa.string())

    return prints


def likeness_column():
    """A function from two fingerprint columns to their likeness."""

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(bytes.fromhex(x.as_py()), bytes.fromhex(y.as_py())) for x, y in zip(a, b)], pa.float64())

    return alike
