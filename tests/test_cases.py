"""Case lifecycle queries against their SQL statements, plus merge idempotence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import materialize
from blotter.plans import cases as C
from blotter.plans import sql_statement
from blotter.sinks.keyed import KeyedTable
from blotter.sources.tables import Tables
from blotter.storage import fresh_dir
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

QUERIES = {
    "latest_case_versions": C.run_latest_case_versions,
    "apply_case_updates": C.run_apply_case_updates,
    "case_status_history": C.run_case_status_history,
    "status_transition_counts": C.run_status_transition_counts,
    "days_to_arrest": C.run_days_to_arrest,
    "case_status_per_crime_current": C.run_case_status_per_crime_current,
    "open_case_backlog": C.run_open_case_backlog,
    "partitioned_case_store": C.run_partitioned_case_store,
    "incremental_month_counts": C.run_incremental_month_counts,
    "status_dwell_times": C.run_status_dwell_times,
    "reopened_cases": C.run_reopened_cases,
}


def test_reapplying_updates_changes_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    store = C.CaseStore(spark, fresh_dir(spark, "test_case_store"))
    store.load_versions(t.incidents)
    late, early = t.case_updates.randomSplit([0.5, 0.5], seed=7)
    store.apply_updates(late)
    store.apply_updates(early)
    once = rows_of_spark(store.current())
    store.apply_updates(early)
    store.apply_updates(t.case_updates)
    assert_same_rows(rows_of_spark(store.current()), once)
    assert_same_rows(once, rows_of_spark(C.apply_case_updates(t.incidents, t.case_updates)))


def test_history_store_is_idempotent_and_periods_do_not_overlap(spark):
    t = Tables(spark, data_dir("odd"))
    store = C.HistoryStore(spark, fresh_dir(spark, "test_history"), buckets=8, event_writers_per_bucket=3)
    store.load_versions(t.incidents)
    store.apply_updates(t.case_updates)
    first = rows_of_spark(store.read())
    store.apply_updates(t.case_updates)
    assert_same_rows(rows_of_spark(store.read()), first)
    by_case = {}
    for case_id, status, start, end in first:
        by_case.setdefault(case_id, []).append((start, end, status))
    for periods in by_case.values():
        periods.sort()
        for (_, e1, before), (s2, _, after) in zip(periods, periods[1:]):
            assert e1 is not None and (e1 < s2 or (e1 == s2 and before != after))


def test_month_totals_merge_twice_counts_once(spark):
    t = Tables(spark, data_dir("odd"))
    totals = C.MonthTotals(spark, fresh_dir(spark, "test_totals"))
    a, b = t.incidents.randomSplit([0.7, 0.3], seed=3)
    assert totals.merge("a", a)
    assert totals.merge("b", b)
    assert not totals.merge("b", b)
    got = rows_of_spark(totals.totals())
    cols, expected = rows_of_sql(duck(data_dir("odd")), sql_statement("incremental_month_counts"))
    assert_same_rows(got, expected)


def test_rewriting_one_month_replaces_only_that_partition(spark):
    t = Tables(spark, data_dir("odd"))
    path = fresh_dir(spark, "test_partitions")
    C.write_case_partitions(t.incidents, path)
    before = {(r.Year, r.Month): r.rows for r in C.partition_row_counts(C.read_case_partitions(spark, path)).collect()}
    month = t.incidents.where((F.year("date_occured") == 2022) & (F.month("date_occured") == 3)).limit(5)
    C.write_case_partitions(month, path)
    after = {(r.Year, r.Month): r.rows for r in C.partition_row_counts(C.read_case_partitions(spark, path)).collect()}
    assert after[(2022, 3)] == 5
    assert {k: v for k, v in after.items() if k != (2022, 3)} == {k: v for k, v in before.items() if k != (2022, 3)}


def _history(events, span):
    return sorted(map(tuple, C.history_from_events(C.effective_events(events), span).collect()), key=str)


def test_history_does_not_depend_on_window_width(spark):
    t = Tables(spark, data_dir("odd"))
    events = C.status_events(t.incidents, t.case_updates)
    base = _history(events, 10 * 365 * C.DAY_MICROS)
    for width in (1_000_000, 3_600_000_000, C.DAY_MICROS):
        assert _history(events, width) == base


def _replayed_history(events):
    """Brute force: at each instant of a case only the strongest event counts."""
    out = []
    for case in sorted({e[0] for e in events}):
        by_time = {}
        for _, t, prio, code, _ in (e for e in events if e[0] == case):
            by_time[t] = max(by_time.get(t, (-1, "")), (prio, code or ""))
        current, start = None, None
        for t, (prio, code) in sorted(by_time.items()):
            new = None if prio == C.VOID_PRIORITY else code
            if new != current:
                if current is not None:
                    out.append((case, current, start, t))
                current, start = new, t
        if current is not None:
            out.append((case, current, start, None))
    return sorted(out, key=str)


def test_history_matches_sequential_replay(spark):
    from datetime import datetime, timedelta
    base = datetime(2021, 1, 1, 23, 0)
    h = timedelta(hours=1)
    # Made-up events: changes within a day, across midnight, repeats, voids and equal times.
    events = [
        (1, base, 0, "IO"), (1, base + h, 1, "IO"), (1, base + 2 * h, 1, "AR"), (1, base + 2 * h, 2, None),
        (1, base + 30 * h, 1, "IO"), (1, base + 30 * h, 1, "JR"), (1, base + 50 * h, 0, "IO"),
        (2, base, 2, None), (2, base + h, 1, "AX"), (2, base + 26 * h, 1, "AX"), (2, base + 72 * h, 1, "UK"),
        (3, base, 0, "IO"), (3, base, 1, "AR"), (3, base, 1, "IO"),
        (4, base, 0, "AO"), (4, base + h, 0, "IO"), (4, base + h, 1, "AO"), (4, base + 40 * h, 1, "IO"),
    ]
    events = [(*e, True) for e in events]
    df = spark.createDataFrame(events, "case_id bigint, t timestamp, prio int, code string, filed boolean")
    for width in (3_600_000_000, C.DAY_MICROS):
        got = _history(df, width)
        assert got == _replayed_history(events)
    assert [r[1] for r in got if r[0] == 4] == ["AO", "IO"]


def test_salted_writers_split_buckets_without_changing_rows(spark):
    import glob
    from blotter.sinks.keyed import KeyedTable
    t = Tables(spark, data_dir("odd"))
    events = C.status_events(t.incidents, t.case_updates)
    one = KeyedTable(spark, fresh_dir(spark, "t_one_writer"), "case_id", buckets=4)
    many = KeyedTable(spark, fresh_dir(spark, "t_many_writers"), "case_id", buckets=4, writers_per_bucket=3)
    one.replace_buckets(events)
    many.replace_buckets(events)
    assert sorted(map(tuple, one.read().collect()), key=str) == sorted(map(tuple, many.read().collect()), key=str)
    files = glob.glob(f"{many.path.removeprefix('file:')}/data-*/bucket=0/part-*.parquet")
    assert len(files) > 1


def test_busy_cases_have_the_same_history_as_others(spark):
    rows = [(c, i * 40_000 + c, i % 3, "ABCA"[(i * c) % 4], i == 1) for c in range(1, 9) for i in range(3 * c)]
    events = spark.createDataFrame(rows, "case_id bigint, s bigint, prio int, code string, filed boolean")
    events = events.withColumn("t", F.timestamp_seconds("s")).drop("s")
    usual = sorted(rows_of_spark(C.history_from_events(events)), key=str)
    assert len(usual) > 8
    for busy, span in ((0, C.DAY_MICROS), (10, 3_600_000_000)):
        assert sorted(rows_of_spark(C.history_from_events(events, span, busy)), key=str) == usual


def test_tasks_do_not_grow_with_the_case_table(spark, monkeypatch):
    monkeypatch.setattr(materialize, "ROWS_PER_TASK", 100)
    incidents = Tables(spark, data_dir("sf0.001")).incidents
    dealt = C._spread_versions(incidents)
    assert dealt.rdd.getNumPartitions() >= incidents.count() / 100 > 8


def test_a_large_bucket_has_several_writers(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        table = KeyedTable(spark, fresh_dir(spark, "test_writers"), "case_id", buckets=1)
        table.replace_buckets(spark.range(0, 50_000, 1, 8).select(F.col("id").alias("case_id"), F.xxhash64("id").alias("x")))
    finally:
        spark.conf.set(key, before)
    assert table.read().count() == 50_000 and len(table.read().inputFiles()) > 3


def test_rows_beyond_the_limit_of_a_task_are_not_joined_into_one(spark, monkeypatch):
    monkeypatch.setattr(materialize, "ROWS_PER_TASK", 100)
    assert materialize.spread(spark.range(1_000), 1_000, "id").rdd.getNumPartitions() == 10
    sizes = materialize.spread(spark.range(400), 400, "id").rdd.glom().map(len).collect()
    assert sum(sizes) == 400 and max(sizes) <= 100
