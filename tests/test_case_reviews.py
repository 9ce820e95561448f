"""Case loads and reviews: SQL statements, hand-derived results and restarts.

All cases and export lines here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from blotter.plans import breakdowns, case_loads, case_reviews, timeseries
from blotter.plans.job import run_folder_report_job
from blotter.schema import EXPORT_FIELDS, INCIDENTS
from blotter.sources.tables import Tables
from blotter.storage import FileSystem, fresh_dir
from tests.conftest import data_dir

QUERIES = {
    "load_case_exports": case_loads.run_load_case_exports,
    "month_end_caseload": case_reviews.run_month_end_caseload,
    "case_correction_log": case_reviews.run_case_correction_log,
    "clean_case_table": case_reviews.run_clean_case_table,
    "late_update_impact": case_reviews.run_late_update_impact,
    "late_filing_nowcast": timeseries.run_late_filing_nowcast,
    "weapon_share_trend": breakdowns.run_weapon_share_trend,
}
HISTORY = "case_id bigint, case_status_id string, valid_from timestamp, valid_to timestamp"
UPDATES = "case_id bigint, updated_at timestamp, received_at timestamp, update_kind string, case_status_id string"
LINES = "file_name string, line_no bigint, received_at timestamp, line string"


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def cases(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in INCIDENTS.fields) for r in rows], INCIDENTS)


def test_caseload_counts_periods_at_month_ends(spark):
    history = spark.createDataFrame([
        (1, "IO", utc(2021, 1, 5), utc(2021, 2, 1)),  # ends exactly at the end of January
        (1, "AR", utc(2021, 2, 1), None),
        (2, "IO", utc(2021, 1, 10), utc(2021, 1, 20)),  # over before any month ends
        (2, "IO", utc(2021, 3, 3), utc(2021, 4, 2)),
        (3, "IO", utc(2021, 1, 31, 23, 59), None),
    ], HISTORY)
    latest = spark.createDataFrame([(1, 7), (2, 7), (3, None)], "case_id bigint, area_id bigint")
    rows = sorted(map(tuple, case_reviews.month_end_caseload(history, latest).collect()), key=str)
    months = [(2021, m) for m in (1, 2, 3, 4)]
    want = [(2021, 1, 7, "IO", 1), (2021, 3, 7, "IO", 1)]
    want += [(y, m, 7, "AR", 1) for y, m in months[1:]] + [(y, m, None, "IO", 1) for y, m in months]
    assert rows == sorted(want, key=str)


def test_nowcast_of_a_small_triangle(spark):
    def filed(occurred, reported, n):
        return [{"case_id": 1, "date_occured": date(2021, occurred, 9), "reported_at": utc(2021, reported, 20)}] * n

    rows = filed(1, 1, 4) + filed(1, 2, 2) + filed(1, 4, 2) + filed(2, 2, 6) + filed(2, 3, 3) + filed(4, 4, 5)
    rows += filed(4, 3, 1)  # filed before it occurred: no lag
    rows += filed(4, 5, 9) + [{"case_id": 1, "reported_at": utc(2021, 1, 1)}]  # after the cutoff, without a date
    out = timeseries.late_filing_nowcast(cases(spark, *rows), datetime(2021, 5, 1)).orderBy("Month").collect()
    # Growth: lag 1 (6 + 9) / (4 + 6), lag 2 none, lag 3 8 / 6.
    growth = {1: 1.0, 2: 8 / 6, 3: 8 / 6, 4: 1.5 * 8 / 6}
    counts = {1: 8, 2: 9, 3: 0, 4: 6}
    assert [(r.Year, r.Month, r.filed) for r in out] == [(2021, m, n) for m, n in counts.items()]
    assert [r.expected for r in out] == pytest.approx([counts[m] * growth[m] for m in counts])


def test_corrections_are_logged_field_by_field(spark):
    first = {"case_id": 1, "reported_at": utc(2021, 1, 1), "victim_sex": "F", "victim_age": 30}
    second = first | {"reported_at": utc(2021, 1, 5), "victim_sex": "f ", "victim_age": None, "date_occured": date(2021, 1, 1)}
    third = first | {"reported_at": utc(2021, 1, 5, 6), "date_occured": date(2021, 1, 1)}
    log = case_reviews.case_correction_log(
        cases(spark, first, first, second, second, third, third | {"reported_at": utc(2022, 1, 1)}, {"case_id": 2, "reported_at": utc(2021, 1, 1)})
    )
    assert sorted(map(tuple, log.drop("case_id", "reported_at").collect()), key=str) == sorted([
        ("date_occured", None, "2021-01-01"), ("victim_age", "30", None), ("victim_sex", "F", "f "),
        ("victim_age", None, "30"), ("victim_sex", "f ", "F"),
    ], key=str)


def test_discarded_values_are_logged_with_what_was_recorded(spark):
    t = Tables(spark, data_dir("odd"))
    clean = case_reviews.CleanCases(spark, fresh_dir(spark, "clean"))
    at = {"reported_at": utc(2021, 1, 1), "status_since": utc(2021, 1, 1)}
    area = t.areas.first()
    live = cases(
        spark,
        {"case_id": 1, "area_id": area.area_id, "victim_sex": " m ", "victim_age": -1, "case_status_id": "zz "} | at,
        {"case_id": 2, "area_id": 12345, "victim_sex": "-", "victim_descent_id": " ", "victim_age": 120} | at,
    ).withColumn("status_since", F.col("reported_at"))
    clean.publish(live, t.lookups())
    rows = {r.case_id: r for r in clean.cases().collect()}
    assert (rows[1].victim_sex, rows[1].Area, rows[1].victim_age, rows[1].discarded) == ("M", area.area.strip(), None, 2)
    assert (rows[2].victim_sex, rows[2].area_id, rows[2].victim_age, rows[2].discarded) == (None, None, 120, 3)
    assert {tuple(r) for r in clean.discarded_values().collect()} == {
        (1, "victim_age", "-1"), (1, "case_status_id", "zz "),
        (2, "area_id", "12345"), (2, "victim_sex", "-"), (2, "victim_descent_id", " "),
    }
    clean.publish(case_reviews.apply_case_updates(t.incidents, t.case_updates), t.lookups())
    assert clean.discarded_values().count() == clean.cases().agg({"discarded": "sum"}).first()[0] > 0


def test_late_voids_and_late_codes_change_a_case(spark):
    filed = [{"case_id": i, "area_id": 3, "case_status_id": "IO", "reported_at": utc(2021, 1, 1)} for i in range(1, 6)]
    day, next_day, later = utc(2021, 2, 1), utc(2021, 2, 2), utc(2021, 2, 2, 0, 0, 1)
    updates = spark.createDataFrame([
        (1, day, later, "VOID", None), (2, day, later, "STATUS", "AR"), (3, day, later, "STATUS", "io "),
        (4, day, next_day, "STATUS", "AR"), (5, day, next_day, "VOID", None), (9, day, later, "VOID", None),
    ], UPDATES)
    assert case_reviews.late_update_impact(cases(spark, *filed), updates).collect() == [(3, 5, 2)]


HEADER = "|".join(EXPORT_FIELDS.fieldNames())


def export_lines(spark, *names):
    files = {
        "b.csv": (utc(2021, 1, 1), [HEADER, "1|2021-01-01|7|510|30|F|W|101||IO", "1|2021-01-01|7|510|31|F|W|101||IO", "", "x|"]),
        "a.csv": (utc(2021, 1, 2), ["﻿" + HEADER, HEADER, "1|2021-01-01||510||F|W|101||AR", "2||||||||| "]),
        "c.csv": (utc(2021, 1, 2), [HEADER, "2|2021-02-30||||||||", "2||9|||||||\r"]),
    }
    rows = [(n, i, at, line) for n, (at, lines) in files.items() if n in names for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def test_files_may_be_loaded_in_any_order_and_again(spark):
    def content(store):
        return sorted(map(tuple, store.cases().collect())), sorted(map(tuple, store.quarantine().collect()))

    whole = case_loads.CaseExportStore(spark, fresh_dir(spark, "loads"), buckets=2)
    whole.load(export_lines(spark, "a.csv", "b.csv", "c.csv"))
    case_1, case_2 = content(whole)[0]
    assert case_1 == (1, date(2021, 1, 1), None, 510, None, "F", "W", 101, None, "AR", "a.csv", 3, 3)
    assert case_2 == (2, None, 9, None, None, None, None, None, None, None, "c.csv", 3, 2)
    assert [r[:3] for r in content(whole)[1]] == [("a.csv", 2, "header"), ("b.csv", 5, "field_count"), ("c.csv", 2, "bad_value")]
    path = fresh_dir(spark, "loads")
    for name in ("c.csv", "a.csv", "c.csv"):
        case_loads.CaseExportStore(spark, path, buckets=2).load(export_lines(spark, name))
    stopped = case_loads.CaseExportStore(spark, path, buckets=2)
    stopped._cases.follow = lambda *_: pytest.fail("stopped")
    with pytest.raises(pytest.fail.Exception):
        stopped.load(export_lines(spark, "b.csv"))
    again = case_loads.CaseExportStore(spark, path, buckets=2)
    again.load(export_lines(spark, "b.csv"))
    assert content(again) == content(whole)


def test_a_missing_input_file_stops_the_folder_job(spark):
    folder, out = fresh_dir(spark, "in"), fresh_dir(spark, "out")
    FileSystem(spark, folder).write_text(f"{folder}/criminal_cases.csv", HEADER + "\n")
    with pytest.raises(FileNotFoundError, match="areas.csv"):
        run_folder_report_job(spark, folder, out)
    assert not FileSystem(spark, out).exists(out)
