"""Spark-native preparation and analysis of yearly soccer roster snapshots.

The package is organised by role:

* ``functions``  – column expressions (rating text, dates, score totals, rules).
* ``operators``  – DataFrame -> DataFrame building blocks (filters, counts, ranking,
  joins, cleaning, profiling, updates, graphs, similarity, models).
* ``sources``    – reading and writing tables (parquet, CSV, JDBC, catalog).
* ``plans``      – the jobs users run: each takes ``(spark, data_dir)`` and returns a
  lazy DataFrame built from the operators.
* ``streaming``  – Structured Streaming versions of the incremental jobs.

Nothing runs at import time and no function creates its own SparkSession.
"""

__all__ = ["schema"]
