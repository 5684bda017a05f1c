"""Pairing of two snapshot years of the same players.

``snapshot_delta`` is the plain inner equi-join the definition asks for: every row of the
first year meets every row of the second year with equal keys, so shared names multiply.
``best_improvements`` answers "the k largest deltas" without materialising those products:
within a key group the k largest ``to - from`` differences only use the k largest later scores
and the k smallest earlier scores, and pairs with a NULL score are counted rather than built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_analytics.operators.ranking import top_k_per_group


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def snapshot_delta(
    scored: DataFrame,
    keys: Sequence[str],
    from_year: int,
    to_year: int,
    score: str = "score",
    year: str = "year",
) -> DataFrame:
    """Every (from_year row, to_year row) pair with equal non-NULL keys: keys, score_from, score_to, improvement."""
    before = _keyed(scored.where(F.col(year) == from_year), keys).select(*keys, F.col(score).alias("score_from"))
    after = _keyed(scored.where(F.col(year) == to_year), keys).select(*keys, F.col(score).alias("score_to"))
    joined = before.join(after, list(keys), "inner")
    return joined.select(*keys, "score_from", "score_to", (F.col("score_to") - F.col("score_from")).alias("improvement"))


def best_improvements(
    scored: DataFrame,
    keys: Sequence[str],
    from_year: int,
    to_year: int,
    k: int,
    score: str = "score",
    year: str = "year",
) -> DataFrame:
    """Candidate pairs holding the ``k`` best improvements of every key group, as (keys, improvement).

    Per group: up to ``k`` pairs built from the ``k`` largest later and ``k`` smallest earlier
    non-NULL scores, plus up to ``k`` rows with a NULL improvement standing for the pairs in which
    either score is NULL. Ranking these rows gives the same top ``k`` as ranking all pairs.
    """
    before = _keyed(scored.where(F.col(year) == from_year), keys).select(*keys, F.col(score).alias("s"))
    after = _keyed(scored.where(F.col(year) == to_year), keys).select(*keys, F.col(score).alias("s"))

    low_before = top_k_per_group(before.where(F.col("s").isNotNull()), keys, [F.col("s").asc()], k, "_r")
    high_after = top_k_per_group(after.where(F.col("s").isNotNull()), keys, [F.col("s").desc()], k, "_r")
    pairs = low_before.alias("b").join(high_after.alias("a"), list(keys)).select(
        *keys, (F.col("a.s") - F.col("b.s")).alias("improvement")
    )

    def sizes(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"n_{tag}"), F.count("s").alias(f"nn_{tag}"))

    counted = sizes(before, "b").join(sizes(after, "a"), list(keys))
    n_null = F.least(F.col("n_b") * F.col("n_a") - F.col("nn_b") * F.col("nn_a"), F.lit(k))
    null_pairs = (
        counted.select(*keys, n_null.alias("n_null"))
        .where(F.col("n_null") > 0)
        .select(*keys, F.explode(F.sequence(F.lit(1), F.col("n_null").cast("int"))).alias("_i"))
        .select(*keys, F.lit(None).cast(pairs.schema["improvement"].dataType).alias("improvement"))
    )
    return pairs.unionByName(null_pairs)
