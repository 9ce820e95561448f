"""Hand-derived cases for stored state, clock changes and odd values."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_int32, strip_carriage_return
from blotter.functions.text import has_padding
from blotter.plans import estimates
from blotter.plans.analytics import area_crime_mix_similarity
from blotter.plans.cases import HistoryStore, write_latest_case_versions
from blotter.plans.quality import column_null_profile
from blotter.plans.timeseries import monthly_count_forecast
from blotter.schema import INCIDENTS
from blotter.sinks.csv import export_named_reports
from blotter.sinks.keyed import BUCKET, KeyedTable
from blotter.sinks.snapshots import SnapshotTable
from blotter.sources.tables import Tables
from blotter.storage import FileSystem, fresh_dir
from blotter.streaming.incidents import is_late
from tests.conftest import data_dir

UPDATES = "case_id bigint, updated_at timestamp, received_at timestamp, update_kind string, case_status_id string"


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def incident(case_id, reported, status="IC", day=date(2021, 1, 1), area=1, crime=510):
    values = {"case_id": case_id, "reported_at": reported, "case_status_id": status, "date_occured": day}
    values |= {"area_id": area, "crime_id": crime}
    return tuple(values.get(f.name) for f in INCIDENTS.fields)


def test_publish_after_a_run_that_stopped_before_its_marker(spark):
    path = fresh_dir(spark, "snapshots")
    table = SnapshotTable(spark, path)
    table.publish({"data": spark.range(1)})

    class Stopped(SnapshotTable):
        def _fs(self):
            fs = super()._fs()
            fs.write_text = lambda *_: pytest.fail("stopped")
            return fs

    with pytest.raises(pytest.fail.Exception):
        Stopped(spark, path).publish({"data": spark.range(2)})
    assert table.read().count() == 1
    assert table.publish({"data": spark.range(3)}) == 2
    assert table.read().count() == 3


def test_a_stop_while_the_marker_is_written_leaves_the_old_version(spark):
    path = fresh_dir(spark, "snapshots")
    SnapshotTable(spark, path).publish({"data": spark.range(1)})

    class Stopped(SnapshotTable):
        def _fs(self):
            fs = super()._fs()
            write = fs.write_text

            def half(at, text):
                write(at, "")
                pytest.fail("stopped")

            fs.write_text = half
            return fs

    with pytest.raises(pytest.fail.Exception):
        Stopped(spark, path).publish({"data": spark.range(2)})
    table = SnapshotTable(spark, path)
    assert table.version() == 1 and table.read().count() == 1
    assert table.publish({"data": spark.range(3)}) == 2 and table.read().count() == 3


def _newest(rows):
    return rows.groupBy("k", BUCKET).agg(F.max("v").alias("v"))


def test_a_merge_that_stops_before_its_version_loses_nothing(spark):
    path = fresh_dir(spark, "keyed")
    table = KeyedTable(spark, path, "k", buckets=3)
    table.merge(spark.range(40).selectExpr("id as k", "1 as v"), _newest)
    stopped = KeyedTable(spark, path, "k", buckets=3)
    stopped._add_version = lambda text: pytest.fail("stopped")
    change = spark.range(5).selectExpr("id as k", "2 as v")
    with pytest.raises(pytest.fail.Exception):
        stopped.merge(change, _newest)
    assert table.read().groupBy("v").count().collect() == [(1, 40)]
    for _ in range(4):
        table.merge(change, _newest)
    assert {r.v: r["count"] for r in table.read().groupBy("v").count().collect()} == {1: 35, 2: 5}
    # Folders that this table wrote and replaced again are gone, all others stay.
    assert len([f for f in FileSystem(spark, path).list(path) if "/data-" in f]) == 4
    with pytest.raises(ValueError, match="buckets"):
        KeyedTable(spark, path, "k", buckets=4).merge(change, _newest)


def test_a_following_table_catches_up_after_a_stop(spark):
    path = fresh_dir(spark, "follow")
    source, copy = (KeyedTable(spark, f"{path}/{n}", "k", buckets=4) for n in ("source", "copy"))
    built = []

    def build(rows):
        built.append(rows.count())
        return rows.where("v < 9")

    source.merge(spark.range(30).selectExpr("id as k", "1 as v"), _newest)
    copy.follow(source, build)
    source.merge(spark.range(1).selectExpr("id as k", "9 as v"), _newest)  # stopped before the copy followed
    source.merge(spark.range(29, 30).selectExpr("id as k", "5 as v"), _newest)
    copy.follow(source, build)
    assert {(r.k, r.v) for r in copy.read().collect()} == {(k, 1) for k in range(1, 29)} | {(29, 5)}
    copy.follow(source, build)
    assert len(built) == 2 and built[0] == 30 and built[1] < 30


def test_a_keyed_table_without_rows_keeps_its_columns(spark):
    table = write_latest_case_versions(spark.createDataFrame([], INCIDENTS), fresh_dir(spark, "empty"))
    assert table.columns == [f.name for f in INCIDENTS.fields][:-1] + ["reported_at"] and table.count() == 0


def test_snapshot_versions_may_have_seven_digits(spark):
    path = fresh_dir(spark, "snapshots")
    table = SnapshotTable(spark, path)
    table.publish({"data": spark.range(1)})
    data = FileSystem(spark, path).read_text(f"{path}/v000001/_COMMITTED")
    FileSystem(spark, path).write_text(f"{path}/v999999/_COMMITTED", data)
    assert table.publish({"data": spark.range(5)}) == 1_000_000
    assert table.version() == 1_000_000 and table.read().count() == 5


def test_history_of_a_case_voided_when_filed_becomes_empty(spark):
    at = utc(2021, 1, 2, 8)
    store = HistoryStore(spark, fresh_dir(spark, "history"), buckets=1)
    store.load_versions(spark.createDataFrame([incident(1, at)], INCIDENTS))
    assert store.read().count() == 1
    store.apply_updates(spark.createDataFrame([(1, at, at, "VOID", None)], UPDATES))
    assert store.read().count() == 0


def test_an_update_may_arrive_before_its_case(spark):
    store = HistoryStore(spark, fresh_dir(spark, "history"), buckets=2)
    update = [(7, utc(2021, 1, 5), utc(2021, 1, 5), "STATUS", "AR")]
    store.load_versions(spark.createDataFrame([incident(1, utc(2021, 1, 1))], INCIDENTS))
    store.apply_updates(spark.createDataFrame(update, UPDATES))
    assert {r.case_id for r in store.read().collect()} == {1}
    store.load_versions(spark.createDataFrame([incident(7, utc(2021, 1, 3))], INCIDENTS))
    rows = store.read().where("case_id = 7").orderBy("valid_from").collect()
    assert [r.case_status_id for r in rows] == ["IC", "AR"]


def test_a_silent_area_is_forecast_near_zero(spark):
    rows = [incident(i, utc(2021, 1, 1), day=date(2020, 1 + i % 12, 3), area=1) for i in range(120)]
    rows += [incident(i, utc(2021, 1, 1), day=date(2020 + i % 4, 1 + i % 12, 3), area=2) for i in range(480)]
    areas = spark.createDataFrame([(1, "A"), (2, "B")], "area_id bigint, area string")
    out = monthly_count_forecast(spark.createDataFrame(rows, INCIDENTS), areas).collect()
    silent = [r.forecast_cases for r in out if r.area_id == 1]
    assert len(silent) == 6 and max(silent) < 0.1


def test_clock_changes_neither_merge_instants_nor_move_limits(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 01:30 local time happened twice on that night.
        rows = [incident(1, utc(2021, 11, 7, 8, 30)), incident(2, utc(2021, 11, 7, 9, 30))]
        profile = column_null_profile(spark.createDataFrame(rows, INCIDENTS)).where("column_name = 'reported_at'")
        assert profile.first().distinct_values == 2
        day = date(2021, 3, 1)
        rows = [incident(1, utc(2021, 3, 31, 0, 0), day=day), incident(2, utc(2021, 3, 31, 0, 1), day=day)]
        late = spark.createDataFrame(rows, INCIDENTS).select("case_id", is_late(30).alias("late"))
        assert {r.case_id: r.late for r in late.collect()} == {1: False, 2: True}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sample_does_not_depend_on_split_size(spark):
    incidents = Tables(spark, data_dir("sf0.01")).incidents
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = sorted(r.case_id for r in estimates.stratified_case_sample(incidents, 0.05).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = estimates.stratified_case_sample(Tables(spark, data_dir("sf0.01")).incidents, 0.05)
        assert sorted(r.case_id for r in again.collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert 0.03 < len(first) / incidents.count() < 0.07


def test_padding_and_line_ends(spark):
    row = spark.range(1).select(
        has_padding(F.lit(" x")).alias("no_break"),
        has_padding(F.lit("x　")).alias("ideographic"),
        has_padding(F.lit("x y")).alias("inner"),
        parse_int32(F.lit("12\r")).alias("number"),
        strip_carriage_return(F.lit("a\r\r")).alias("line"),
    ).first()
    assert tuple(row) == (True, True, False, None, "a\r")


def test_similarity_of_areas_with_billions_of_cases(spark, monkeypatch):
    from blotter.plans import analytics

    vectors = spark.createDataFrame([("A", 1, 4_000_000_000), ("B", 1, 4_000_000_000)], "Area string, crime_id bigint, n bigint")
    monkeypatch.setattr(analytics, "area_crime_vectors", lambda *_: vectors)
    row = area_crime_mix_similarity(None, None).first()
    assert row[0] == "A" and abs(row[2] - 1.0) < 1e-9


def test_a_failed_export_leaves_no_staging_folder(spark):
    out = fresh_dir(spark, "exports")
    bad = spark.range(1).select(F.raise_error(F.lit("broken")).cast("string").alias("x"))
    with pytest.raises(Exception, match="broken"):
        export_named_reports({"a": spark.range(1), "b": bad}, out, {"a": "a.csv", "b": "b.csv"})
    assert FileSystem(spark, out).list(out) == []
