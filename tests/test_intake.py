"""Export line parsing, validation and summaries against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.plans import intake as I
from tests.conftest import data_dir

QUERIES = {
    "parse_intake_files": I.run_parse_intake_files,
    "quarantine_bad_intake_lines": I.run_quarantine_bad_intake_lines,
    "intake_file_summary": I.run_intake_file_summary,
    "intake_duplicate_lines": I.run_intake_duplicate_lines,
}


def test_field_rules(spark):
    from blotter.functions.parsing import parse_int32, parse_loose_date
    cases = ["7", "+7", "-7", " 7", "7.0", "NA", "2147483647", "2147483648", "12A", "007"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(parse_int32(F.col("s"))).collect()]
    assert got == [7, 7, -7, None, None, None, 2147483647, None, None, 7]
    dates = ["2021-03-09", "2021-3-9", "2021-03-09 10:00:00", "2021-03", "2021", "03/09/2021", "2021-02-30", "N/A"]
    df = spark.createDataFrame([(c,) for c in dates], "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_loose_date(F.col("s"))).collect()]
    assert got == ["2021-03-09", "2021-03-09", "2021-03-09", "2021-03-01", "2021-01-01", None, None, None]


def test_summary_law(spark):
    for r in I.run_intake_file_summary(spark, data_dir("odd")).collect():
        assert r.lines == 1 + r.blank + r.rejected + r.accepted


def test_accepted_plus_rejected_is_all_data_lines(spark):
    lines = spark.read.parquet(f"{data_dir('odd')}/intake_lines.parquet")
    accepted, rejected = I.quarantine_bad_intake_lines(lines)
    assert accepted.count() + rejected.count() == I.data_lines(lines).count()
