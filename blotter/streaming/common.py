"""Shared pieces of the streaming jobs.

Every job reads files that land in a folder, processes micro-batches with
``foreachBatch`` and records its progress in a checkpoint folder, so a job
stopped at any point resumes where it left off. Each micro-batch writes
only into the partition named by its batch id (dynamic partition overwrite),
so a batch replayed after a failure replaces its own output instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a table (idempotent on replay)."""
    from pyspark.sql import functions as F

    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def run_until_caught_up(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Process the landing folder in micro-batches.

    By default everything available now is processed and the query stops
    (for scheduled runs). With ``every`` (say "1 minute") the query keeps
    running with that processing-time trigger and is returned to the caller.
    Either way the checkpoint makes each run start after the last committed
    batch.
    """
    writer = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
