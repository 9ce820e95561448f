"""Breakdowns against their SQL statements; matrices against long-form counts."""

from __future__ import annotations

import pytest

from blotter.plans import breakdowns as B
from blotter.plans import sql_statement
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

QUERIES = {
    "top_premises_per_area": B.run_top_premises_per_area,
    "top_crimes_per_area": B.run_top_crimes_per_area,
    "top_crimes_per_year": B.run_top_crimes_per_year,
    "crime_share_by_area": B.run_crime_share_by_area,
    "weapon_usage_by_crime": B.run_weapon_usage_by_crime,
    "weapon_presence_rate": B.run_weapon_presence_rate,
    "clearance_rate_by_area": B.run_clearance_rate_by_area,
    "victim_age_histogram": B.run_victim_age_histogram,
    "day_of_week_counts": B.run_day_of_week_counts,
    "descent_by_area_counts": B.run_descent_by_area_counts,
    "first_last_occurrence": B.run_first_last_occurrence,
    "crime_codes_never_reported": B.run_crime_codes_never_reported,
    "premises_never_used": B.run_premises_never_used,
    "normalized_premise_counts": B.run_normalized_premise_counts,
    "victim_sex_by_crime_matrix": B.run_victim_sex_by_crime_matrix,
    "area_year_matrix": B.run_area_year_matrix,
    "mean_age_area_year_matrix": B.run_mean_age_area_year_matrix,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    df = QUERIES[name](spark, tables)
    cols, expected = rows_of_sql(duck(tables), sql_statement(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)


def _wide_to_long(df, index):
    out = []
    for r in df.collect():
        d = r.asDict()
        for col, v in d.items():
            if col != index and v != 0:
                out.append((d[index], int(col), v))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_year_matrix(spark, folder):
    tables = data_dir(folder)
    wide = B.run_area_year_matrix(spark, tables)
    _, expected = rows_of_sql(duck(tables), """
        SELECT a.area, CAST(year(f.date_occured) AS INTEGER), count(*)
        FROM incidents f JOIN areas a USING (area_id) WHERE f.date_occured IS NOT NULL GROUP BY 1, 2""")
    assert_same_rows(_wide_to_long(wide, "Area"), expected)
    assert wide.columns[1:] == sorted(wide.columns[1:])
    areas = [r.Area for r in wide.collect()]
    assert areas == sorted(areas)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mean_age_area_year_matrix(spark, folder):
    tables = data_dir(folder)
    wide = B.run_mean_age_area_year_matrix(spark, tables)
    _, expected = rows_of_sql(duck(tables), """
        SELECT a.area, CAST(year(f.date_occured) AS INTEGER), CAST(round_even(avg(f.victim_age), 0) AS BIGINT)
        FROM incidents f JOIN areas a USING (area_id)
        WHERE f.date_occured IS NOT NULL AND f.victim_age IS NOT NULL GROUP BY 1, 2""")
    assert_same_rows(_wide_to_long(wide, "Area"), [e for e in expected if e[2] != 0])


def test_half_to_even_rounding(spark):
    from blotter.operators.aggregates import pivot_mean_rounded
    df = spark.createDataFrame([(1, 2020, 2), (1, 2020, 3), (1, 2021, 3), (1, 2021, 4), (2, 2020, -1)],
                               "k int, y int, v int")
    rows = {r.k: r for r in pivot_mean_rounded(df, ["k"], "y", "v").collect()}
    assert rows[1]["2020"] == 2 and rows[1]["2021"] == 4
    assert rows[2]["2020"] == -1 and rows[2]["2021"] == 0
