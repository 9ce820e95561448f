"""Streaming jobs on small made-up landing files, with a stop and restart between rounds."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark import TaskContext
from pyspark.sql import functions as F

from blotter.plans.reports import crimes_per_month
from blotter.schema import CASE_UPDATES, INCIDENTS
from blotter.sinks.snapshots import SnapshotTable
from blotter.storage import fresh_dir
from blotter.streaming import feeds, incidents


def _case(i, day, area=1, crime=510):
    # Made-up case rows.
    return (i, day, area, crime, 30, "F", "W", 101, None, "IO", datetime(2024, 1, 1, 12))


def _land(spark, rows, schema, folder, name):
    tmp = f"{folder}_{name}_tmp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_monthly_totals_survive_a_restart(spark):
    root = fresh_dir(spark, "t_stream_months")
    first = [_case(1, date(2021, 1, 5)), _case(2, date(2021, 1, 6)), _case(3, None)]
    second = [_case(4, date(2021, 1, 7)), _case(5, date(2019, 3, 1)), _case(5, date(2019, 3, 1))]
    _land(spark, first, INCIDENTS, f"{root}/landing", "a")
    incidents.stream_monthly_counts(spark, f"{root}/landing", f"{root}/store")
    _land(spark, second, INCIDENTS, f"{root}/landing", "b")
    incidents.stream_monthly_counts(spark, f"{root}/landing", f"{root}/store")
    incidents.stream_monthly_counts(spark, f"{root}/landing", f"{root}/store")
    got = [tuple(r) for r in incidents.current_monthly_counts(spark, f"{root}/store").collect()]
    expected = [tuple(r) for r in crimes_per_month(spark.createDataFrame(first + second, INCIDENTS)).collect()]
    assert got == expected == [(None, None, 0), (2019, 3, 2), (2021, 1, 3)]


def test_older_status_change_arriving_late_never_wins(spark):
    root = fresh_dir(spark, "t_stream_status")
    t = datetime
    # Made-up status changes; the second file holds an older change that arrives later.
    newer = [(1, t(2024, 3, 1), t(2024, 3, 1), "STATUS", " ar "), (2, t(2024, 3, 1), t(2024, 3, 1), "VOID", None),
             (2, t(2024, 3, 1), t(2024, 3, 2), "STATUS", "JR")]
    older = [(1, t(2024, 2, 1), t(2024, 3, 5), "STATUS", "IO"), (3, t(2024, 1, 1), t(2024, 3, 5), "STATUS", None)]
    _land(spark, newer, CASE_UPDATES, f"{root}/landing", "a")
    feeds.stream_status_upserts(spark, f"{root}/landing", f"{root}/store", buckets=4)
    _land(spark, older, CASE_UPDATES, f"{root}/landing", "b")
    feeds.stream_status_upserts(spark, f"{root}/landing", f"{root}/store", buckets=4)
    got = sorted((r.case_id, r.case_status_id, r.update_kind, r.updated_at) for r in
                 feeds.current_statuses(spark, f"{root}/store").collect())
    assert got == [(1, "AR", "STATUS", t(2024, 3, 1)), (2, None, "VOID", t(2024, 3, 1))]


def test_running_totals_are_published_without_reading_all_partitions_in_one_task(spark):
    path = fresh_dir(spark, "t_publish")
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    incidents._publish_state(spark, path)(spark.range(0, 8, 1, 8).select("id", task("id").alias("task")), 0)
    rows = SnapshotTable(spark, path).read().collect()
    assert sorted(r.id for r in rows) == list(range(8)) and len({r.task for r in rows}) == 8
