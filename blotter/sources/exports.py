"""Reading a folder of raw case export files as numbered lines.

Spark's text source splits large files into blocks read by different tasks,
and keeps each block's lines in order. A line's number is therefore the
number of lines in the earlier blocks of its file plus its position in its
own block. Positions come from ``monotonically_increasing_id`` (increasing
within a task); block line counts are a small aggregate (one row per block),
so no file is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.storage import FileSystem


def file_columns() -> list[Column]:
    """The text line with the file metadata that numbering needs."""
    return [
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    ]


def number_lines(raw: DataFrame) -> DataFrame:
    """(file_name, line_no, received_at, line) from text rows carrying :func:`file_columns`."""
    raw = raw.withColumn("__rid", F.monotonically_increasing_id())
    blocks = raw.groupBy("__path", "__block").agg(
        F.min("__rid").alias("__first_rid"), F.count(F.lit(1)).alias("__lines")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)))
    # One summary row per block; adaptive execution broadcasts it once its
    # real size is known, and falls back to a sort-merge join beyond that.
    numbered = raw.join(blocks.drop("__lines"), ["__path", "__block"])
    return numbered.select(
        "file_name",
        (F.col("__offset") + F.col("__rid") - F.col("__first_rid") + 1).alias("line_no"),
        "received_at",
        "line",
    )


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, received_at, line) for every line of every file in ``path``.

    received_at is the file's modification time. A UTF-8 byte order mark at
    the start of a file is dropped by the text reader. A missing folder fails
    here, before anything is read.
    """
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"export folder not found: {path}")
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(*file_columns())
    return number_lines(raw)
