"""Approximate nearest neighbours by multiprobe p-stable hashing.

Several tables hash every vector to a cell of a randomly turned and shifted grid. A query visits its
own cell in each table and then the neighbouring cells in the order in which they are most likely
to hold its neighbours: by the squared distances to the cell walls that must be crossed. All
vectors found are ranked by the exact inner product.

For the largest inner product the vectors get one more component that makes them equally long, so
that the nearest vector is the one with the largest product. Only vectors whose lengths differ by
less than a factor of two are made equally long, so that a few long ones do not crowd the others together.

A query for which the cells hold fewer vectors than wanted is compared with all vectors.

Nulls: vectors that are null, zero, or hold null or non-finite components take no part, nor do
vectors of another length than the most common one. Equal vectors travel as one, with the ids that can be among the k nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.sources.scratch import stored
from roster_analytics.sources.tables import read_table

BLOCK = 50_000  # distinct vectors of a cell that one task compares
ASKED = 20_000  # queries that one task compares with its vectors


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as array of doubles) of the vectors that take part."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


class Grid:
    """``tables`` random grids of ``axes`` directions each, with cells ``width`` wide."""

    def __init__(self, length: int, tables: int, axes: int, width: float, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.turn = draw.normal(size=(length + 1, tables * axes)) / width
        self.shift = draw.random(tables * axes)
        self.shape = (tables, axes)

    def places(self, vectors: np.ndarray, longest: np.ndarray | None = None) -> np.ndarray:
        """Coordinates (row, table, axis) in cell widths, of vectors brought to length 1.

        Stored vectors are divided by ``longest``, the greatest length in their range, and filled up; queries are scaled.
        """
        norms = np.linalg.norm(vectors, axis=1)
        scaled = vectors / (norms if longest is None else longest)[:, None]
        filling = np.zeros(len(vectors)) if longest is None else np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0))
        full = np.column_stack([scaled, filling])
        return (full @ self.turn + self.shift).reshape(-1, *self.shape)


def perturbations(axes: int, probes: int) -> list[list[int]]:
    """Sets of wall ranks (0 nearest) to cross, likeliest first, for walls at their expected distances."""
    walls = 2 * axes
    cost = [(k + 1) * (k + 2) / (4 * (axes + 1) * (axes + 2)) if k < axes else 1 - (walls - k) / (axes + 1) + (walls - k) * (walls - k + 1) / (4 * (axes + 1) * (axes + 2)) for k in range(walls)]
    heap, sets = [(cost[0], [0])], [[]]
    while heap and len(sets) < probes:
        total, chosen = heappop(heap)
        if all(walls - 1 - k not in chosen for k in chosen):  # not both walls of one axis
            sets.append(chosen)
        last = chosen[-1] + 1
        if last < walls:
            heappush(heap, (total - cost[last - 1] + cost[last], [*chosen[:-1], last]))
            heappush(heap, (total + cost[last], [*chosen, last]))
    return sets


def cell_ids(cells: np.ndarray) -> np.ndarray:
    """One long for each (row, table) of whole cell coordinates."""
    mixed = np.full(cells.shape[:2], 0x243F6A8885A308D3, np.uint64) + np.arange(cells.shape[1], dtype=np.uint64)
    for axis in range(cells.shape[2]):
        mixed = (mixed ^ cells[:, :, axis].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def probed(places: np.ndarray, sets: list[list[int]]) -> np.ndarray:
    """Cell ids (row, table, probe) of the cells that queries at ``places`` visit."""
    low = places - np.floor(places)
    axes = places.shape[2]
    order = np.argsort(np.concatenate([low, 1 - low], axis=2), axis=2)  # walls, nearest first
    found = []
    for chosen in sets:
        cells = np.floor(places)
        for rank in chosen:
            wall = order[:, :, rank : rank + 1]
            np.put_along_axis(cells, wall % axes, np.take_along_axis(cells, wall % axes, 2) + np.where(wall < axes, -1, 1), 2)
        found.append(cell_ids(cells))
    return np.stack(found, axis=2)


def best_in_cells(residents: pd.DataFrame, visitors: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of each visitor's ``k`` + 1 best residents of the cells that it visits."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
    groups = residents.groupby("cell").indices
    for cell, rows in visitors.groupby("cell").indices.items():
        if cell not in groups:
            continue
        held = groups[cell]
        points = np.frombuffer(b"".join(residents["point"].to_numpy()[held])).reshape(len(held), -1)
        ids = residents["ids"].to_numpy()[held]
        for low in range(0, len(rows), 200):
            part = visitors.iloc[rows[low : low + 200]]
            scores = np.frombuffer(b"".join(part["point"])).reshape(len(part), -1) @ points.T
            least = np.partition(scores, max(len(held) - k - 1, 0), axis=1)[:, max(len(held) - k - 1, 0)]
            query, row = np.nonzero(scores >= least[:, None])  # ties with the last one included
            copies = np.array([len(x) for x in ids[row]])
            found.append(pd.DataFrame({
                "query_id": np.repeat(part["query_id"].to_numpy()[query], copies), "vec_id": np.concatenate(ids[row]), "score": np.repeat(scores[query, row], copies)}))
    every = pd.concat(found).drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return every[every.groupby("query_id").cumcount() <= k]


def best_of_all(distinct: DataFrame, rows: int, queries: DataFrame, asked: int, k: int) -> DataFrame:
    """(query_id, vec_id, score) of at least the ``k`` + 1 best of all ``rows`` vectors for each of the ``asked`` queries."""
    parts, blocks = -(-rows // BLOCK), -(-asked // ASKED)

    def dealt(table: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``count`` groups, once for each of the ``others``."""
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_cells(*(t.assign(cell=0, point=[x.tobytes() for x in t["embedding"]]) for t in (left, right)), k)

    residents = dealt(distinct.select("embedding", "ids"), "embedding", "part", parts, "block", blocks)
    visitors = dealt(queries, "query_id", "block", blocks, "part", parts)
    return residents.groupBy("part", "block").cogroup(visitors.groupBy("part", "block")).applyInPandas(compare, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best other vectors in ``found``."""
    found = found.where("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 8, axes: int = 4, width: float = 1.0, probes: int = 60
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` found with the largest inner product.

    A query is never its own neighbour; ties go to the smaller vec_id. It gets fewer than ``k`` rows
    only if there are no more other vectors. Cells are ``width`` times the longest vector of a range
    of lengths wide; more tables or probes find more of the true neighbours.
    """
    # Many copies of one vector are gathered in two steps, so that no list is long.
    first_ids = F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1)
    parted = usable(vectors).groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(1024)).alias("_part")).agg(first_ids.alias("ids"))
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1)
    norm = F.greatest(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)), F.lit(1e-300))
    distinct = parted.groupBy("embedding").agg(merged.alias("ids")).withColumn("norm", norm).withColumn("range", F.floor(F.log2("norm")))
    distinct = stored(distinct, "distinct-vectors")
    ranges = distinct.groupBy("range").agg(F.max("norm").alias("longest"), F.max(F.size("embedding")).alias("length"), F.count("*").alias("rows")).collect()
    longest, rows = {r["range"]: r["longest"] for r in ranges}, sum(r["rows"] for r in ranges)
    grid = Grid(max((r["length"] for r in ranges), default=1), tables, axes, width)
    sets = perturbations(axes, probes)

    def packed(points: np.ndarray) -> pa.Array:
        return pa.array([p.tobytes() for p in points], pa.binary())

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.stack(batch.column(0).to_numpy(zero_copy_only=False))
                lengths = np.array([longest[r] for r in batch.column(2).to_pylist()])
                cells, data = cell_ids(np.floor(grid.places(points, lengths))), packed(points)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays([pa.array(cells[:, table]), data, batch.column(1)], ["cell", "point", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                points = np.stack(part.column(1).to_numpy(zero_copy_only=False))
                cells = probed(grid.places(points), sets).reshape(len(points), -1)
                yield pa.RecordBatch.from_arrays([part.column(0), packed(points), pa.array(list(cells), pa.list_(pa.int64()))], ["query_id", "point", "cells"])

    residents = distinct.select("embedding", "ids", "range").mapInArrow(store, "cell long, point binary, ids array<long>")
    asking = usable(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    visitors = asking.mapInArrow(ask, "query_id long, point binary, cells array<long>")
    # A cell with more than BLOCK vectors is cut in slices; there are at most tables * rows / BLOCK such cells.
    full = residents.groupBy("cell").count().where(F.col("count") > BLOCK).select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("slices"))
    full = F.broadcast(stored(full, "full-cells"))
    shards = max(1, tables * rows // BLOCK)
    blocks = max(1, -(-asking.count() // ASKED))  # each block of queries meets its own copy of a shard
    slices = F.coalesce("slices", F.lit(1))
    shard = F.pmod(F.xxhash64("cell", "slice"), F.lit(shards)).alias("shard")
    residents = residents.join(full, "cell", "left").withColumn("slice", F.pmod(F.xxhash64("point"), slices)).select(shard, "cell", "point", "ids")
    residents = residents.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = visitors.withColumn("cell", F.explode("cells")).join(full, "cell", "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), (slices - 1).cast("long"))))
    # A query travels once to each shard, with all its cells there.
    visits = visits.groupBy("query_id", "point", shard).agg(F.collect_set("cell").alias("cells"))
    visits = visits.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_cells(left, right.explode("cells").rename(columns={"cells": "cell"}).astype({"cell": "int64"}), k)

    found = residents.groupBy("shard", "block").cogroup(visits.groupBy("shard", "block")).applyInPandas(compare, "query_id long, vec_id long, score double")
    found = stored(ranked(found, k), "neighbours")
    served = found.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    short = stored(asking.join(served, "query_id", "left_anti"), "short-queries")
    left = short.count()
    if not left or not rows:
        return found
    return found.join(served, "query_id", "left_semi").select(*found.columns).unionByName(ranked(best_of_all(distinct, rows, short, left, k), k))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors found for every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
