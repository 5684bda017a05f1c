"""Exact k-nearest neighbours in a few dimensions without building all pairs.

Points with equal vectors are first collapsed: only the smallest ids of each vector can be anyone's neighbours,
so a vector shared by a huge number of players costs no more than any other. The different vectors are dealt
into cells of about equal size, by halving the space again and again at the medians of a sample. Every vector
first meets its own cell. Its k-th neighbour there bounds how far away a nearer one can be, so it then visits
only the cells whose box comes that close. Each visit returns no more than k points, and the nearest of all
visits are the answer, ties broken by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.ranking import top_k_per_group
from roster_analytics.sources.scratch import stored

SAMPLE = 50_000  # vectors on whose medians space is halved; all vectors are then dealt
VISITS_A_TASK = 1_000_000
FOUND = "vec array<double>, sq double, neighbor_id {id}"


def vector_groups(points: DataFrame, id_col: str, vec_col: str, keep_ids: int) -> DataFrame:
    """(vec, ids): one row per distinct vector with its ``keep_ids`` smallest different ids."""
    smallest = top_k_per_group(points.select(vec_col, id_col).distinct(), [vec_col], [F.col(id_col).asc()], keep_ids, "_r")
    return smallest.groupBy(F.col(vec_col).alias("vec")).agg(F.sort_array(F.collect_list(id_col)).alias("ids"))


def halvings(sample: np.ndarray, depth: int) -> list[tuple[int, float] | None]:
    """A binary tree as a list, the children of entry i at 2i + 1 and 2i + 2: (dimension, largest value of the lower half)."""
    tree: list[tuple[int, float] | None] = [None] * (2**depth - 1)
    waiting = [(0, sample)]
    while waiting:
        node, part = waiting.pop()
        if node >= len(tree) or len(part) < 2:
            continue
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        values = np.sort(part[:, widest])
        cut = values[(len(values) - 1) // 2]
        if cut == values[-1]:  # the upper half would be empty
            cut = values[max(0, np.searchsorted(values, cut) - 1)]
        if cut == values[-1]:
            continue
        tree[node] = widest, float(cut)
        lower = part[:, widest] <= cut
        waiting += [(2 * node + 1, part[lower]), (2 * node + 2, part[~lower])]
    return tree


def cells_of(vectors: np.ndarray, tree: list[tuple[int, float] | None]) -> np.ndarray:
    cells, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if node >= len(tree) or tree[node] is None:
            cells[rows] = node
        elif len(rows):
            dimension, cut = tree[node]
            lower = vectors[rows, dimension] <= cut
            waiting += [(2 * node + 1, rows[lower]), (2 * node + 2, rows[~lower])]
    return cells


def _nearest(asked: np.ndarray, held: pd.DataFrame, k: int, within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of ``asked``, squared distance, id) of the ``k`` nearest points of ``held`` that lie ``within`` a squared distance, nearest first."""
    counts = held["ids"].map(len).to_numpy()
    ids, vectors = np.concatenate(held["ids"].to_list()), np.repeat(np.stack(held["vec"].to_list()), counts, axis=0)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    step = max(1, 2_000_000 // len(ids))
    for low in range(0, len(asked), step):
        part = asked[low : low + step]
        sq = np.zeros((len(part), len(ids)))
        for d in range(vectors.shape[1]):
            sq += (part[:, d, None] - vectors[None, :, d]) ** 2
        reach = within[low : low + step]
        if len(ids) > k:
            reach = np.minimum(reach, np.partition(sq, k - 1, axis=1)[:, k - 1])
        rows, columns = np.nonzero(sq <= reach[:, None])
        found = sq[rows, columns]
        order = np.lexsort((columns, found, rows))  # columns are in the order of ids
        rows, columns, found = rows[order], columns[order], found[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        yield rows[first] + low, found[first], ids[columns[first]]


def _found(vectors: pd.Series, asked: np.ndarray, held: pd.DataFrame, k: int, within: np.ndarray) -> pd.DataFrame:
    parts = [pd.DataFrame({"row": r, "sq": sq, "neighbor_id": ids}) for r, sq, ids in _nearest(asked, held, k, within)]
    found = pd.concat(parts)
    return found.assign(vec=vectors.to_numpy()[found["row"].to_numpy()])


def nearest_neighbours(
    points: DataFrame,
    k: int = 5,
    id_col: str = "id",
    vec_col: str = "vec",
    dims: int = 6,
    levels: int = 24,
    exact: bool = True,
    slice_size: int = 2_000,
) -> DataFrame:
    """(id, rank, neighbor_id, distance): the ``k`` nearest other points by Euclidean distance.

    Space is halved until a cell has about ``slice_size`` vectors, but at most ``levels`` times. With
    ``exact=False`` a vector visits only cells within half the distance at which there may be nearer
    points, so some neighbours may be missed.
    """
    id_type = points.schema[id_col].dataType.simpleString()
    groups = stored(vector_groups(points, id_col, vec_col, k + 1), "vectors")
    size = groups.count()
    depth = min(levels, max(0, int(np.ceil(np.log2(max(1, size) / slice_size)))))
    sample = groups.select("vec").where(F.rand(7) < min(1.0, 2 * SAMPLE / max(1, size))).limit(SAMPLE).toPandas()["vec"]
    tree = halvings(np.stack(sample.to_list()) if len(sample) else np.zeros((0, dims)), depth)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=cells_of(np.stack(batch["vec"].to_list()), tree))

    dealt = stored(groups.mapInPandas(deal, f"vec array<double>, ids array<{id_type}>, cell long"), "cells")
    ends = [f(F.col("vec")[d]).alias(f"{name}{d}") for name, f in (("low", F.min), ("high", F.max)) for d in range(dims)]
    boxes = dealt.groupBy("cell").agg(*ends).toPandas()  # one row for each ``slice_size`` vectors
    names, lows, highs = (boxes[c].to_numpy() for c in ("cell", [f"low{d}" for d in range(dims)], [f"high{d}" for d in range(dims)]))
    share = 1.0 if exact else 0.25

    def at_home(held: pd.DataFrame) -> pd.DataFrame:
        asked = np.stack(held["vec"].to_list())
        found = _found(held["vec"], asked, held, k + 1, np.full(len(asked), np.inf))
        # With fewer than k + 1 points at home, nearer ones may be anywhere.
        last = found.groupby("row")["sq"].agg(["max", "size"]).reindex(range(len(asked)))
        reach = np.where(last["size"] > k, last["max"], np.inf)
        home = held["cell"].iloc[0]
        visits = []
        for vector, limit in zip(asked, reach):
            away = np.maximum(np.maximum(lows - vector, vector - highs), 0)
            visits.append(names[((away**2).sum(axis=1) <= limit * share) & (names != home)])
        nearest = found.groupby("row")
        return pd.DataFrame({"vec": held["vec"].to_numpy(), "reach": reach, "visits": visits, "sq": nearest["sq"].agg(list), "ids": nearest["neighbor_id"].agg(list)})

    home = stored(dealt.groupBy("cell").applyInPandas(at_home, f"vec array<double>, reach double, visits array<long>, sq array<double>, ids array<{id_type}>"), "neighbours")
    visits = home.select("vec", "reach", F.explode("visits").alias("cell"))
    # Where very many vectors visit one cell, several tasks share them.
    most = visits.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    parts = -(-most // VISITS_A_TASK) or 1
    visits = visits.withColumn("part", F.pmod(F.xxhash64("vec"), F.lit(parts)))
    hosts = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def away(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame(columns=["vec", "sq", "neighbor_id"], dtype=object)
        return _found(asked["vec"], np.stack(asked["vec"].to_list()), held, k + 1, asked["reach"].to_numpy())[["vec", "sq", "neighbor_id"]]

    schema = FOUND.format(id=id_type)
    met = visits.groupBy("cell", "part").cogroup(hosts.groupBy("cell", "part")).applyInPandas(away, schema)
    own = home.select("vec", F.inline(F.arrays_zip("sq", F.col("ids").alias("neighbor_id"))))
    # Of the k + 1 nearest points of a vector, each of its own players leaves itself out.
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("sq", "neighbor_id"))), 1, k + 1)
    best = own.union(met).groupBy("vec").agg(nearest.alias("_nearest"))
    players = points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).join(best, "vec")
    others = F.slice(F.filter("_nearest", lambda n: n["neighbor_id"] != F.col("id")), 1, k)
    return players.select("id", F.posexplode(others).alias("rank", "_n")).select(
        "id", (F.col("rank") + 1).alias("rank"), F.col("_n.neighbor_id").alias("neighbor_id"), F.sqrt("_n.sq").alias("distance"))


__all__ = ["nearest_neighbours", "vector_groups"]
