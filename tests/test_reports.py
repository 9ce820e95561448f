"""The count reports against their SQL statements, plus order and null rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from blotter.plans import reports as R
from tests.conftest import data_dir, duck, rows_of_sql

QUERIES = {
    "crimes_per_area_premise": R.run_crimes_per_area_premise,
    "top_crime_types": R.run_top_crime_types,
    "crimes_per_month": R.run_crimes_per_month,
    "case_status_per_crime": R.run_case_status_per_crime,
    "victim_profile_cube": R.run_victim_profile_cube,
    "victim_profile_cube_marked": R.run_victim_profile_cube_marked,
    "crimes_per_area": R.run_crimes_per_area,
    "area_premise_rollup": R.run_area_premise_rollup,
    "preview_area_report": R.run_preview_area_report,
    "month_year_matrix": R.run_month_year_matrix,
}


def test_area_premise_order(spark):
    rows = R.run_crimes_per_area_premise(spark, data_dir("sf0.01")).collect()
    keys = [((r.Area is not None), r.Area or "", -r.NumberOfCrimes) for r in rows]
    assert keys == sorted(keys)


def test_month_rows_in_time_order_null_first(spark):
    rows = R.run_crimes_per_month(spark, data_dir("odd")).collect()
    assert (rows[0].Year, rows[0].Month, rows[0].CrimesPerMonth) == (None, None, 0)
    rest = [(r.Year, r.Month) for r in rows[1:]]
    assert rest == sorted(rest)


def test_month_year_matrix_sums_to_dated_rows(spark):
    tables = data_dir("odd")
    m = R.run_month_year_matrix(spark, tables)
    assert "null" not in m.columns and m.columns[0] == "Month"
    years = m.columns[1:]
    assert years == sorted(years) and all(len(y) == 4 for y in years)
    total = m.select(sum(F.col(f"`{y}`") for y in years).alias("t")).agg(F.sum("t")).first()[0]
    dated = spark.read.parquet(f"{tables}/incidents.parquet").where("date_occured is not null").count()
    assert total == dated
    months = [r.Month for r in m.collect()]
    assert months == sorted(months) and 0 not in months


def test_cube_grouping_sets_each_sum_to_total(spark):
    cube = R.run_victim_profile_cube_marked(spark, data_dir("odd"))
    sums = {r.grouping: r.s for r in cube.groupBy("grouping").agg(F.sum("NumberOfCrimes").alias("s")).collect()}
    assert len(sums) == 8 and len(set(sums.values())) == 1
    assert cube.count() == cube.distinct().count()


def test_top_crimes_ties_never_skip_larger(spark):
    tables = data_dir("sf0.01")
    top = R.run_top_crime_types(spark, tables).collect()
    counts = [r.NumberOfCrimes for r in top]
    assert counts == sorted(counts, reverse=True) and len(top) == 10
    _, all_groups = rows_of_sql(
        duck(tables),
        "SELECT c.crime_desc, count(c.crime_desc) FROM incidents f JOIN crime_codes c USING (crime_id) GROUP BY 1",
    )
    kept = {r.Top10Crimes for r in top}
    assert all(n <= counts[-1] for label, n in all_groups if label not in kept)
