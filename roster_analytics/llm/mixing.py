"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: target words divided by the
source's words. The expected copies are summed along the source in order of document size, one
random offset is added, and a document is taken once for every integer that its stretch of the sum
crosses. Because neighbours in that order are alike in size, the words taken come near the target.
Documents that hold a large part of their source's target are drawn first; the others make up for
what these took too much or too little.

Nulls: a null text has no words; a null ``source`` is a source of its own; rows with the same
``doc_id`` (null included) are documents of their own. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.llm.common import ROW, WORD, keyed, matching, positions
from roster_analytics.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the size of all
    documents. No target exceeds ``most`` times its source's size; the excess goes to the others
    by weight. Windows run over one row per source.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
    cap = most * F.col("source_size")
    # The sources that reach their cap first are those with the smallest cap for their weight.
    first = everything.orderBy(cap / F.col("_weight"), F.col("source").asc_nulls_last())
    rest = first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    totals = totals.withColumn("_level", left / F.sum("_weight").over(rest)).withColumn("_full", cap <= F.col("_weight") * F.col("_level"))
    level = F.min_by(F.when(~F.col("_full"), F.col("_level")), F.when(~F.col("_full"), cap / F.col("_weight"))).over(everything)
    return totals.select("source", "source_size", F.when(F.col("_full"), cap).otherwise(F.col("_weight") * level).cast("double").alias("target"))


def _copies(rate: F.Column, offset: F.Column) -> F.Column:
    """How many integers the document's stretch of the summed expected copies crosses."""
    crossed = F.floor(rate * (F.col("position") + 1) + offset) - F.floor(rate * F.col("position") + offset)
    return F.least(crossed, F.ceil(rate))


def _nearest_offset(placed: DataFrame, rate: F.Column, goal: F.Column, seed: int, draws: int) -> DataFrame:
    """(source, _offset, _taken): of ``draws`` random offsets, the one whose words come nearest ``goal``."""
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / float(1 << 30) for k in range(draws)]
    sums = placed.groupBy("source").agg(
        F.first(goal).alias("_goal"), *(F.sum(_copies(rate, u) * F.col("size")).alias(f"_sum{k}") for k, u in enumerate(offsets)))
    tried = [F.struct(F.abs(F.col(f"_sum{k}") - F.col("_goal")).alias("miss"), u.alias("offset"), F.col(f"_sum{k}").alias("taken")) for k, u in enumerate(offsets)]
    best = F.array_min(F.array(*tried))
    return sums.select("source", best["offset"].alias("_offset"), best["taken"].alias("_taken"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 42, draws: int = 16, large: float = 0.02
) -> DataFrame:
    """One row per document: its number (see :func:`keyed`), doc_id, source, size (words), source_size, target and copies in the mix.

    The random offset is the best of ``draws`` seeded ones, so reruns with the same ``seed`` agree.
    Documents longer than ``large`` of their source's target are drawn before the others.
    """
    numbered = docs if ROW in docs.columns else keyed(docs.select("doc_id", "source", "text"))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = numbered.select(ROW, "doc_id", "source", words.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("_draw"))
    placed = positions(sizes, ["size", "_draw", ROW], within=["source"])
    placed = matching(placed, source_targets(placed, weights, most), ["source"])
    is_large = F.col("size") > large * F.col("target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    halves = placed.groupBy("source").agg(
        F.sum(F.when(is_large, F.col("size")).otherwise(0)).alias("_large"), F.sum(F.when(is_large, 0).otherwise(F.col("size"))).alias("_small"))
    placed = matching(placed, halves, ["source"])
    first = _nearest_offset(placed.where(is_large), rate, rate * F.col("_large"), seed, draws)
    placed = matching(placed, first, ["source"], "left").withColumnsRenamed({"_offset": "_first_offset", "_taken": "_first_taken"})
    rest = F.col("target") - F.coalesce("_first_taken", F.lit(0))
    rest_rate = F.when(F.col("_small") > 0, F.least(F.greatest(rest / F.col("_small"), F.lit(0.0)), F.lit(float(most)))).otherwise(0.0)
    second = _nearest_offset(placed.where(~is_large), rest_rate, rest, seed + 1, draws)
    copies = F.when(is_large, _copies(rate, F.col("_first_offset"))).otherwise(_copies(rest_rate, F.col("_offset")))
    return matching(placed, second, ["source"], "left").select(ROW, "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as :func:`plan_mix` takes it, with the columns of ``docs``."""
    numbered = keyed(docs)
    taken = plan_mix(numbered, **options).where("copies > 0").select(ROW, F.col("copies").alias("_copies"))
    return matching(numbered, taken, [ROW]).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, beside its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
