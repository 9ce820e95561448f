"""Hand-derived results on a tiny star schema with nulls, orphans, shared labels and ties.

All rows are made up for the test.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from blotter.plans import reports as R
from blotter.schema import AREAS, CASE_STATUSES, CRIME_CODES, DESCENTS, INCIDENTS, PREMISES


@pytest.fixture(scope="module")
def star(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    d = date
    cases = [
        (1, d(2020, 1, 5), 1, 100, 30, "F", "A", 10, None, "IC"),
        (2, d(2020, 1, 31), 1, 100, 30, "F", "A", 10, 1, "AA"),
        (3, d(2020, 2, 29), 1, 200, 0, None, "W", 12, None, "IC"),
        (4, d(2021, 1, 1), 2, 200, None, "M", None, 13, None, "NN"),
        (5, d(2021, 12, 31), 2, 300, 41, "M", "-", 14, None, "IC"),
        (6, None, 9, 999, 25, "X", None, 10, None, "IC"),
        (7, d(2021, 12, 1), 2, None, 30, "F", "A", 11, None, "ZZ"),
        (8, d(2020, 1, 10), 1, 999, -1, None, None, None, None, None),
    ]
    return {
        "incidents": df([c + (None,) for c in cases], INCIDENTS),
        "areas": df([(1, "North"), (2, "South")], AREAS),
        "premises": df([(10, "LANE"), (11, "PORCH, FRONT"), (12, None), (13, "OLD CODE"), (14, "OLD CODE")], PREMISES),
        "crime_codes": df([(100, "THEFT"), (200, "FRAUD"), (300, None), (400, "UNUSED")], CRIME_CODES),
        "descents": df([("A", "Alpha"), ("W", "Omega ")], DESCENTS),
        "case_statuses": df([("IC", "Open"), ("AA", "Arrest"), ("NN", None)], CASE_STATUSES),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_area_premise(star):
    got = rows(R.crimes_per_area_premise(star["incidents"], star["premises"], star["areas"]))
    assert got == [("North", "LANE", 2), ("North", None, 1), ("South", "OLD CODE", 2), ("South", "PORCH, FRONT", 1)]


def test_top_crimes(star):
    assert rows(R.top_crime_types(star["incidents"], star["crime_codes"])) == [("FRAUD", 2), ("THEFT", 2), (None, 0)]


def test_top_crimes_inner_join_has_no_null_row_without_crime_300(star):
    codes = star["crime_codes"].where(F.col("crime_id") != 300)
    assert rows(R.top_crime_types(star["incidents"], codes)) == [("FRAUD", 2), ("THEFT", 2)]


def test_months(star):
    assert rows(R.crimes_per_month(star["incidents"])) == [
        (None, None, 0), (2020, 1, 3), (2020, 2, 1), (2021, 1, 1), (2021, 12, 2)]


def test_status_per_crime(star):
    got = rows(R.case_status_per_crime(star["incidents"], star["crime_codes"], star["case_statuses"]))
    assert got == [(None, "Open", 1), ("FRAUD", None, 0), ("FRAUD", "Open", 1), ("THEFT", "Arrest", 1),
                   ("THEFT", "Open", 1)]


def test_cube_keeps_look_alike_rows(star):
    got = sorted(rows(R.victim_profile_cube(star["incidents"], star["descents"])),
                 key=lambda r: tuple((x is None, str(x)) for x in r))
    expected = [("Alpha", "F", 30, 2), ("Alpha", "F", None, 2), ("Alpha", None, 30, 2), ("Alpha", None, None, 2),
                (None, "F", 30, 2), (None, "F", None, 2), (None, None, 30, 2),
                ("Omega ", None, 0, 1), ("Omega ", None, 0, 1), ("Omega ", None, None, 1), ("Omega ", None, None, 1),
                (None, None, 0, 1), (None, None, 0, 1), (None, None, None, 1), (None, None, None, 3)]
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_matrix(star):
    m = R.month_year_matrix(R.crimes_per_month(star["incidents"]))
    assert m.columns == ["Month", "2020", "2021"]
    assert rows(m) == [(1, 3, 1), (2, 1, 0), (12, 0, 2)]


def test_reports_do_not_depend_on_partitioning(star, spark):
    inc = star["incidents"]
    for parts in (1, 3, 7):
        shuffled = inc.repartition(parts)
        assert rows(R.crimes_per_area_premise(shuffled, star["premises"], star["areas"])) == rows(
            R.crimes_per_area_premise(inc, star["premises"], star["areas"]))
        assert sorted(map(str, rows(R.victim_profile_cube(shuffled, star["descents"])))) == sorted(
            map(str, rows(R.victim_profile_cube(inc, star["descents"]))))
