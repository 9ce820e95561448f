"""Reliable materialization of small intermediate results.

Some shapes need an action before the final plan can be built (a pivot's
column list comes from the data). Checkpointing the small aggregate to the
shared checkpoint folder means the fact is scanned once, not once per action,
and the lineage is cut so a lost executor does not force a rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.storage import checkpoint_root, fresh_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# A task that sorts or caches this many rows needs a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of about ``rows`` rows, dealt by ``keys`` over enough tasks to keep each of them small."""
    tasks = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a number, Spark joins small partitions, by their compressed bytes: a task could get millions of rows.
    return df.repartition(max(tasks, usual), *keys) if tasks > 1 else df.repartition(*keys)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint folder and read it back.

    For large intermediate results that several later steps read, each with
    its own columns and filters.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
