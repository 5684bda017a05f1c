"""Spreading CPU-heavy work over the cluster's cores.

A scan yields at most one task per parquet row group, so a small input stored as one large row
group is read by one task. Before CPU-heavy per-row work (rating text resolution, wide
aggregations) such a frame is spread round-robin over the default parallelism. When the input
already has at least that many partitions, which is the case for large tables, nothing changes
and no shuffle is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
