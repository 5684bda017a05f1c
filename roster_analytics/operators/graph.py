"""Iterative graph algorithms over edge DataFrames.

Each step is a join and a grouped aggregation. What it gives is written to the session's
checkpoint folder, so the plan never grows with the number of steps and a lost executor only
recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.sources.scratch import checkpoint_root, stored


def _materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and continue from the written copy."""
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int | None = None,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
) -> DataFrame:
    """Weighted PageRank: (node, score), scores summing to 1.

    A node passes its score to its out-neighbours in proportion to edge weight; a node without
    out-edges spreads it evenly over all nodes. Iterates until no score moves by more than
    ``tolerance``. Each step is one join of the scores with the normalised edges and a grouped
    sum; the scores are checkpointed every step, and one small aggregate per step returns the
    largest change and the next step's dangling mass. Raises RuntimeError if ``max_iterations`` is
    given and reached first.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    out_weight = edges.groupBy(src).agg(F.sum(weight).alias("_out"))
    shares = _materialise(edges.join(out_weight, src).select(
        F.col(src).alias("_src"), F.col(dst).alias("_dst"), (F.col(weight) / F.col("_out")).alias("_p")))
    senders = out_weight.select(F.col(src).alias("node"), F.lit(False).alias("_sends"))
    nodes = _materialise(ends.join(senders, "node", "left").select(
        "node", F.coalesce("_sends", F.lit(True)).alias("dangling")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    ranks = _materialise(nodes.select("node", "dangling", F.lit(1.0 / n).alias("score")))
    mass = ranks.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    steps = 0
    while True:
        if steps == max_iterations:
            raise RuntimeError(f"PageRank has not converged after {steps} steps")
        steps += 1
        contrib = ranks.join(shares, ranks["node"] == shares["_src"]).groupBy("_dst").agg(
            F.sum(F.col("score") * F.col("_p")).alias("_in"))
        base = (1.0 - damping) / n + damping * mass / n
        updated = _materialise(nodes.join(contrib, nodes["node"] == contrib["_dst"], "left").select(
            "node", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")))
        stats = updated.alias("u").join(ranks.alias("r"), "node").agg(
            F.max(F.abs(F.col("u.score") - F.col("r.score"))).alias("delta"),
            F.sum(F.when(F.col("u.dangling"), F.col("u.score"))).alias("mass"),
        ).first()
        ranks = updated
        mass = stats["mass"] or 0.0
        if stats["delta"] <= tolerance:
            break
    return ranks.select("node", "score")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): the smallest node id reachable from each node over undirected edges.

    Each round links all larger neighbours of a node to its smallest neighbour, then all smaller
    ones, until every node points straight at the smallest of its component. The rounds grow with
    the logarithm of the longest chain, not with its length.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    links = stored(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
        links = stored(small.select("l.a", F.col("l.m").alias("b")).where("a <> b").distinct(), "links")
    nodes = ends.select("a").union(ends.select("b")).distinct()
    return nodes.join(links, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
