"""Time series queries against their SQL statements, plus the forecast's shape."""

from __future__ import annotations

import pytest

from blotter.plans import sql_statement
from blotter.plans import timeseries as S
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

QUERIES = {
    "rolling_28_day_area_counts": S.run_rolling_28_day_area_counts,
    "month_over_month_area_change": S.run_month_over_month_area_change,
    "monthly_counts_filled": S.run_monthly_counts_filled,
    "crime_type_yearly_change": S.run_crime_type_yearly_change,
    "area_day_spike_alerts": S.run_area_day_spike_alerts,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    df = QUERIES[name](spark, tables)
    cols, expected = rows_of_sql(duck(tables), sql_statement(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)


def test_spike_alerts_find_a_planted_spike(spark):
    from datetime import date, timedelta
    rows = [(1, date(2021, 1, 1) + timedelta(days=i)) for i in range(60)]
    rows += [(1, date(2021, 2, 20))] * 12
    df = spark.createDataFrame(rows, "area_id bigint, date_occured date")
    out = S.area_day_spike_alerts(df).collect()
    assert [(r.day, r.cases) for r in out] == [(date(2021, 2, 20), 13)]


def test_forecast_has_six_months_per_area(spark):
    out = S.run_monthly_count_forecast(spark, data_dir("sf0.01"))
    rows = out.collect()
    per_area = {}
    for r in rows:
        per_area.setdefault(r.Area, []).append(r.horizon)
        assert r.forecast_cases >= 0
    assert per_area and all(sorted(h) == [1, 2, 3, 4, 5, 6] for h in per_area.values())
