"""Exactly-once table sinks for streaming results.

``UpsertLog`` stores the rows an update-mode query emits, one folder per micro-batch
(``batch_id=N``). A replayed batch rewrites its own folder with the same rows, so restarts never
duplicate anything. Reading takes, per key, the row of the latest batch: the table is merged on
read, and its size is bounded by the number of keys times the number of batches that touched
them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


class UpsertLog:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.path, f"{BATCH_COLUMN}={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Current table: for each key, its row from the most recent batch."""
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN))
        return log.groupBy(*self.keys).agg(latest.alias("_row")).select(
            *self.keys, *[F.col("_row." + c).alias(c) for c in values])


def file_stream(spark: SparkSession, folder: str, table_file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with the schema of the files already there.

    ``table_file_glob`` names one table of the folder, a single file or a folder of part files.
    """
    if table_file_glob:
        path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, table_file_glob))
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(path):
            folder, table_file_glob = os.path.join(folder, table_file_glob), None
    reader = spark.read
    if table_file_glob:
        reader = reader.option("pathGlobFilter", table_file_glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if table_file_glob:
        stream = stream.option("pathGlobFilter", table_file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(folder)
