"""Streaming jobs over the status change feed and the raw case export files.

* Status changes are upserted into a table keyed by case_id. A case keeps
  the change with the greatest effect time (VOID over STATUS, then the
  greater code at equal times), whatever order changes arrive in. The merge
  is a max, so replaying a micro-batch changes nothing; only the hash
  buckets a micro-batch touches are rewritten.
* Export files are parsed as they land and appended to the typed case
  table; the checkpoint records which files were taken, so after a stop no
  file is skipped or taken twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.plans.cases import VOID_PRIORITY, clean_updates
from blotter.plans.intake import parse_intake_files
from blotter.schema import CASE_UPDATES
from blotter.sinks.keyed import BUCKET, DEFAULT_BUCKETS, KeyedTable
from blotter.sources.exports import file_columns, number_lines
from blotter.streaming.common import BATCH, run_until_caught_up, write_batch_partition


def update_stream(spark: SparkSession, folder: str, max_files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(CASE_UPDATES)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(folder)
    )


def _keep_latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("case_id", BUCKET).agg(F.max("upd").alias("upd"))


def stream_status_upserts(
    spark: SparkSession,
    folder: str,
    store: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Apply status changes from the landing folder to the keyed status table."""
    table = KeyedTable(spark, f"{store}/status", "case_id", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = clean_updates(batch).groupBy("case_id").agg(F.max(F.struct("t", "prio", "code")).alias("upd"))
        table.merge(best, _keep_latest)

    stream = update_stream(spark, folder, max_files_per_batch)
    return run_until_caught_up(stream, handle, f"{store}/checkpoint", every=every)


def current_statuses(spark: SparkSession, store: str) -> DataFrame:
    """One row per case with its kept change: status (null for VOID), kind and effect time."""
    table = KeyedTable(spark, f"{store}/status", "case_id").read()
    void = F.col("upd.prio") == VOID_PRIORITY
    return table.select(
        "case_id",
        F.col("upd.code").alias("case_status_id"),
        F.when(void, "VOID").otherwise("STATUS").alias("update_kind"),
        F.col("upd.t").alias("updated_at"),
    )


def stream_export_files(
    spark: SparkSession,
    folder: str,
    store: str,
    max_files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Parse export files as they land and append their typed rows to the case table."""
    stream = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        .text(folder)
        .select(*file_columns())
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Numbering reads the batch twice (block summary and lines); keep it.
        batch = batch.persist()
        write_batch_partition(parse_intake_files(number_lines(batch)), f"{store}/cases", batch_id)
        batch.unpersist()

    return run_until_caught_up(stream, handle, f"{store}/checkpoint", every=every)


def ingested_cases(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/cases").drop(BATCH)
