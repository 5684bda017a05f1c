"""Yearly snapshot files: read each year's CSV by its header, tag it, stack by column name, type it.

Each file is read on its own, with every column as text, so a column is bound by its header name
(never by position) and a value such as ``70+2`` can never break type inference. The frames are
tagged with their year, stacked with ``unionByName`` (column sets must match) and cast once to
the target types; rating and date text stay text for the preparation steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def tag_year(df: DataFrame, year: int, year_column: str = "year") -> DataFrame:
    return df.withColumn(year_column, F.lit(year).cast("int"))


def stack_snapshots(frames: Mapping[int, DataFrame], column_order: Sequence[str] | None = None) -> DataFrame:
    """Tag each frame with its year and union them by column name, keeping duplicates.

    Frames whose column names differ as sets are rejected with ``ValueError``. The result has
    ``column_order`` (default: the first frame's order, then ``year``).
    """
    if not frames:
        raise ValueError("no snapshot frames to stack")
    items = sorted(frames.items())
    first_cols = set(items[0][1].columns)
    for year, df in items[1:]:
        if set(df.columns) != first_cols:
            diff = sorted(first_cols.symmetric_difference(df.columns))
            raise ValueError(f"snapshot {year} has different columns: {diff}")
    tagged = [tag_year(df, year) for year, df in items]
    stacked = reduce(lambda a, b: a.unionByName(b), tagged)
    order = list(column_order) if column_order is not None else [*items[0][1].columns, "year"]
    return stacked.select(*order)


def read_snapshot_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """One yearly CSV with a header, every column read as text.

    Empty fields stay empty text and unquoted empty fields are NULL, matching how the files
    were written; quotes, commas and Unicode inside quoted fields are preserved. Set
    ``multi_line`` only for files with line breaks inside fields: it stops Spark from splitting
    a large file across tasks.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to ``schema``'s types in ``schema``'s order; bad numbers fail loudly."""
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        out.append(c.alias(field.name) if isinstance(field.dataType, StringType) else c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_snapshot_csvs(
    spark: SparkSession, paths: Mapping[int, str], schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read one CSV per year, align by header names, stack and type to ``schema`` (which includes ``year``)."""
    frames = {year: read_snapshot_csv(spark, p, multi_line) for year, p in paths.items()}
    stacked = stack_snapshots(frames, [f.name for f in schema.fields])
    return cast_to_schema(stacked, schema)


MARKS = ["file", "line", "problem"]


def read_marked_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One yearly CSV typed to ``schema``, with the columns ``file``, ``line`` and ``problem`` set on damaged lines.

    The problem is ``fields`` if a line has fewer or more fields than the header, ``value`` if a field can't be read
    as its column's type. Every line stands for itself, so an open quote cannot swallow the next one; fields
    with line breaks inside are therefore damaged lines here.
    """
    options = {"escape": '"', "emptyValue": "", "nullValue": None, "columnNameOfCorruptRecord": "line"}
    columns = spark.read.options(header=True, **options).csv(path).columns
    unknown = set(columns) - set(schema.names)
    if unknown:
        raise ValueError(f"{path} has unknown columns: {sorted(unknown)}")
    line = StructField("line", StringType())
    # Without column pruning every field of a line is checked, whichever columns are wanted.
    read = spark.read.options(header=True, enforceSchema=False, columnPruning=False, **options)
    rows = read.schema(StructType([*(schema[c] for c in columns), line])).csv(path)
    as_text = ", ".join(f"`{c}` string" for c in [*columns, "line"])
    fields_fit = F.from_csv("line", as_text, {k: v for k, v in options.items() if v is not None})["line"].isNull()
    damaged = F.col("line").isNotNull()
    return rows.withColumns({
        "file": F.when(damaged, F.col("_metadata.file_path")),
        "problem": F.when(damaged, F.when(fields_fit, F.lit("value")).otherwise(F.lit("fields")))})


def load_snapshot_files(spark: SparkSession, paths: Mapping[int, str], schema: StructType, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load one CSV per year into two tables under ``out_dir``, which must not exist yet: good rows and damaged lines.

    ``damaged=false`` holds the good rows, typed to ``schema`` (which includes ``year``). ``damaged=true`` holds for each
    damaged line its year, file, whole text and problem, and the fields that could be read. All files are read once.
    """
    marked = stack_snapshots({year: read_marked_csv(spark, path, schema) for year, path in paths.items()}, [*schema.names, *MARKS])
    marked.withColumn("damaged", F.col("line").isNotNull()).write.partitionBy("damaged").parquet(out_dir)
    # Read with a fixed schema, both tables exist even if one of them has no rows.
    stored = spark.read.schema(StructType([*marked.schema, StructField("damaged", StringType())])).parquet(out_dir)
    return stored.where("damaged = 'false'").select(*schema.names), stored.where("damaged = 'true'").select(*MARKS, *schema.names)


def write_snapshot_csv(df: DataFrame, path: str, rows_a_file: int = 100_000) -> None:
    """Write a frame as CSV with a header, to a path that must not exist yet, so that text survives a round trip.

    NULL is written as an unquoted empty field and empty text as ``""``; fields with commas,
    quotes or line breaks are quoted, and surrounding spaces are kept. Files hold at most ``rows_a_file``
    rows, since one with line breaks inside fields is read by a single task.
    """
    (
        df.write.option("header", True)
        .option("maxRecordsPerFile", rows_a_file)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", '""')
        .csv(path)
    )
