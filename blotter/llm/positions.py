"""Exact positions of rows inside their group, without gathering a group in one task.

Rows are dealt by range and numbered where they lie; the few totals per task and
group tell how many rows of the group came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.scratch import Scratch


def number_rows(rows: DataFrame, group: str, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with ``pos`` (from 0 inside its group, nulls first) and ``n`` (rows of the group).

    A null group is a group like any other. Rows that agree in ``order`` get
    different positions. The result is stored, so positions stay as they are.
    """
    # Rows are written in order, and the id grows with the row inside each task.
    placed = scratch.keep(
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_id", F.monotonically_increasing_id()),
        "in-order",
    )
    task = F.shiftright("_id", 33).alias("_task")
    parts = placed.groupBy(F.col(group).alias("_of"), task).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_of")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task and group. Stored, so that the planner knows its size.
    parts = scratch.keep(
        parts.select(
            "_of",
            "_task",
            (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
            F.sum("_n").over(whole).alias("n"),
        ),
        "totals",
    )
    same = F.col(group).eqNullSafe(F.col("_of")) & (F.shiftright("_id", 33) == F.col("_task"))
    return placed.join(parts, same).select(*rows.columns, (F.col("_id") + F.col("_shift")).alias("pos"), "n")
