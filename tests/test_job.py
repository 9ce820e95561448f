"""Publishing: views, named exports, appended CSV, delimited reads and export folders."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from blotter.plans import job as J
from blotter.plans import sql_statement
from blotter.plans.intake import parse_intake_files
from blotter.schema import EXPORT_FIELDS
from blotter.sinks.csv import export_named_reports
from blotter.sources.delimited import read_delimited
from blotter.sources.exports import read_export_folder
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

QUERIES = {
    "export_named_reports": J.run_export_named_reports,
    "append_report_csv": J.run_append_report_csv,
    "register_report_views": J.run_register_report_views,
    "adhoc_sql_over_views": J.run_adhoc_sql_over_views,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    df = QUERIES[name](spark, tables)
    cols, expected = rows_of_sql(duck(tables), sql_statement(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(rows_of_spark(df), expected)


def _files(folder):
    return {f: open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder))}


def test_exports_rerun_identical_and_leave_other_files(spark, tmp_root):
    out = os.path.join(tmp_root, "exports")
    os.makedirs(out)
    with open(os.path.join(out, "notes.txt"), "w") as f:
        f.write("keep me")
    # Several partitions per report: the export must still hold every row once.
    df = spark.range(0, 1000, numPartitions=7).select(
        (F.col("id") % 13).alias("k"), F.lit("a, b").alias("label"), F.lit("pad ").alias("p")
    ).orderBy("k", F.desc("id"))
    reports = {"r": df}
    export_named_reports(reports, out, {"r": "R.csv"})
    first = _files(out)
    export_named_reports(reports, out, {"r": "R.csv"})
    assert _files(out) == first
    assert set(first) == {"notes.txt", "R.csv"}
    lines = first["R.csv"].decode().splitlines()
    assert lines[0] == "k,label,p" and len(lines) == 1001
    assert lines[1] == '0,"a, b",pad'
    ks = [int(x.split(",")[0]) for x in lines[1:]]
    assert ks == sorted(ks)


def test_delimited_read_is_lenient(spark, tmp_root):
    path = os.path.join(tmp_root, "cases.csv")
    # Invented rows exercising each lenient parsing rule.
    with open(path, "w") as f:
        f.write("a|b|c|d|e|f|g|h|i|j\n")
        f.write("1|2021-03-09|7|510|bad| M |h|101||AR\n")
        f.write("2|2021-03|7.0|2147483648|30|F\n")
        f.write("\n")
        f.write("3|03/09/2021|1|2|3|X|W|4|5|IO|extra\n")
    rows = read_delimited(spark, path, EXPORT_FIELDS).collect()
    assert len(rows) == 3
    assert rows[0].victim_age is None and rows[0].victim_sex == " M " and rows[0].Weapon_used_id is None
    assert rows[1].date_occured == date(2021, 3, 1) and rows[1].area_id is None and rows[1].crime_id is None
    assert rows[1].case_status_id is None
    assert rows[2].date_occured is None and rows[2].case_status_id == "IO"


def test_missing_input_fails_before_reading(spark, tmp_root):
    with pytest.raises(Exception):
        read_delimited(spark, os.path.join(tmp_root, "nope.csv"), EXPORT_FIELDS)
    with pytest.raises(FileNotFoundError):
        read_export_folder(spark, os.path.join(tmp_root, "no-folder"))
    with pytest.raises(FileNotFoundError):
        J.load_lookups(spark, os.path.join(tmp_root, "no-folder"))


def test_export_folder_numbers_lines_across_blocks(spark, tmp_root):
    folder = os.path.join(tmp_root, "intake")
    os.makedirs(folder)
    header = "|".join(f.name for f in EXPORT_FIELDS.fields)
    expected = []
    for n, count in (("a.csv", 20000), ("b.csv", 3)):
        lines = ["﻿" + header] + [f"{i}|2021-01-01|1|510|30|F|W|101||IO" for i in range(count)] + [""]
        with open(os.path.join(folder, n), "w") as f:
            f.write("\n".join(lines) + "\n")
        # The text reader drops a byte order mark at the start of a file.
        expected += [(n, i + 1, line.removeprefix("﻿")) for i, line in enumerate(lines)]
    # Small blocks force each file to be split across several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = [(r.file_name, r.line_no, r.line) for r in read_export_folder(spark, folder).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == sorted(expected)
    parsed = parse_intake_files(read_export_folder(spark, folder))
    assert parsed.count() == 20003


def test_export_encoding_rules(spark, tmp_root):
    out = os.path.join(tmp_root, "encoding")
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "a, b"), (4, 'q"x'), (5, "pad ")], "k int, v string"
    ).orderBy("k")
    export_named_reports({"r": df}, out, {"r": "E.csv"})
    lines = open(os.path.join(out, "E.csv")).read().splitlines()
    assert lines == ["k,v", "1,", '2,""', '3,"a, b"', '4,"q\\"x"', "5,pad"]


def test_empty_report_exports_header_only(spark, tmp_root):
    out = os.path.join(tmp_root, "empty")
    export_named_reports({"r": spark.createDataFrame([], "k int, v string")}, out, {"r": "Empty.csv"})
    assert open(os.path.join(out, "Empty.csv")).read().splitlines() == ["k,v"]


def test_preview_is_the_head_of_the_ordered_report(spark):
    from blotter.plans import reports as R
    tables = data_dir("sf0.01")
    head = [tuple(r) for r in R.run_preview_area_report(spark, tables).collect()]
    full = [tuple(r) for r in R.run_crimes_per_area_premise(spark, tables).collect()]
    assert len(head) == 20 and head == full[:20]


def test_lookups_load_from_pipe_delimited_files(spark, tmp_root):
    from blotter.sources.delimited import STAR_FILES
    from blotter.sources.tables import read_table
    folder = os.path.join(tmp_root, "star_csv")
    tables = data_dir("sf0.001")
    for name in ("areas", "premises", "crime_codes", "weapons", "descents", "case_statuses"):
        (read_table(spark, tables, name).write.option("sep", "|").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(folder, STAR_FILES[name][0])))
    from_csv = J.load_lookups(spark, folder, fmt="csv")
    from_parquet = J.load_lookups(spark, tables)
    for name, df in from_csv.items():
        assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, from_parquet[name].collect()), key=str)
