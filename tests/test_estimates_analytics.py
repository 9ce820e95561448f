"""Estimates within their error bounds; analytics against SQL or brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from blotter.plans import analytics as A
from blotter.plans import estimates as E
from blotter.plans import sql_statement
from blotter.plans.cases import latest_case_versions
from blotter.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

QUERIES = {
    "crime_series_linking": A.run_crime_series_linking,
    "area_crime_mix_similarity": A.run_area_crime_mix_similarity,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    df = QUERIES[name](spark, tables)
    cols, expected = rows_of_sql(duck(tables), sql_statement(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    tables = data_dir(folder)
    got = {r.area_id: r.est_cases for r in E.run_approx_distinct_cases_per_area(spark, tables).collect()}
    _, exact = rows_of_sql(duck(tables), "SELECT area_id, count(DISTINCT case_id) FROM incidents GROUP BY 1")
    assert set(got) == {a for a, _ in exact}
    for area, n in exact:
        assert abs(got[area] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_within_rank_tolerance(spark, folder):
    tables = data_dir(folder)
    got = {r.crime_id: r for r in E.run_approx_victim_age_quantiles(spark, tables).collect()}
    _, ages = rows_of_sql(duck(tables), "SELECT crime_id, list(victim_age ORDER BY victim_age) FROM incidents "
                                        "WHERE victim_age IS NOT NULL GROUP BY 1")
    assert set(got) == {c for c, _ in ages}
    for crime, values in ages:
        n = len(values)
        r = got[crime]
        assert r.rows == n
        tol = max(1, 0.01 * n)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(pos - target) for pos in positions) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    tables = data_dir(folder)
    got = {r.crime_id: r.est_cases for r in E.run_approx_top_crime_types(spark, tables).collect()}
    _, exact = rows_of_sql(duck(tables), "SELECT crime_id, count(*) FROM incidents WHERE crime_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in exact)
    for code, n in exact:
        if n >= 0.01 * total:
            assert abs(got[code] - n) <= 0.02 * n
        if n < 0.005 * total:
            assert code not in got


def test_sample_is_repeatable_and_near_one_percent(spark):
    tables = data_dir("sf0.1")
    a = E.run_stratified_case_sample(spark, tables)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, E.run_stratified_case_sample(spark, tables).collect()))
    kept = {r.area_id: r.n for r in a.groupBy("area_id").agg(F.count("*").alias("n")).collect()}
    full = Tables(spark, tables).incidents.groupBy("area_id").agg(F.count("*").alias("n")).collect()
    for r in full:
        mean = 0.01 * r.n
        assert abs(kept.get(r.area_id, 0) - mean) <= 4 * math.sqrt(mean) + 1


def test_series_on_a_made_up_chain(spark):
    from datetime import date
    rows = [(1, 1, 510, 101, date(2021, 1, 1)), (2, 1, 510, 101, date(2021, 1, 2)),
            (3, 1, 510, 101, date(2021, 1, 3)), (4, 1, 510, 101, date(2021, 1, 5)),
            (5, 1, 510, 101, date(2021, 1, 5)), (6, 2, 510, 101, date(2021, 1, 2))]
    df = spark.createDataFrame(rows, "case_id bigint, area_id bigint, crime_id bigint, premis_id bigint, date_occured date")
    got = sorted(tuple(r) for r in A.crime_series_linking(df).collect())
    assert got == [(1, 1, 3, date(2021, 1, 1), date(2021, 1, 3)), (2, 1, 3, date(2021, 1, 1), date(2021, 1, 3)),
                   (3, 1, 3, date(2021, 1, 1), date(2021, 1, 3)), (4, 4, 2, date(2021, 1, 5), date(2021, 1, 5)),
                   (5, 4, 2, date(2021, 1, 5), date(2021, 1, 5))]


def test_arrest_model_beats_crime_rate_baseline(spark):
    t = Tables(spark, data_dir("sf0.1"))
    cases = latest_case_versions(t.incidents)
    model = A.arrest_outcome_model(cases, t.case_statuses)
    base = A.crime_rate_baseline(cases, t.case_statuses)
    assert model.count() == base.count()
    assert model.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert A.roc_auc(model) >= A.roc_auc(base) - 0.01


def test_clusters_cover_every_area(spark):
    out = A.run_area_crime_mix_clusters(spark, data_dir("sf0.01")).collect()
    _, areas = rows_of_sql(duck(data_dir("sf0.01")),
                           "SELECT DISTINCT a.area FROM incidents f JOIN areas a USING (area_id) WHERE crime_id IS NOT NULL")
    assert sorted(r.Area for r in out) == sorted(a for (a,) in areas)
    assert len({r.cluster for r in out}) > 1


def test_clusters_separate_obvious_mix_groups(spark):
    from datetime import date
    # Made-up cases: North and East are mostly crime 1, South and West mostly crime 2.
    rows = []
    for area, main in ((1, 1), (2, 2), (3, 1), (4, 2)):
        rows += [(area, main)] * 50 + [(area, 3 - main)] * 5
    inc = spark.createDataFrame([(i, a, c, date(2021, 1, 1)) for i, (a, c) in enumerate(rows)],
                                "case_id bigint, area_id bigint, crime_id bigint, date_occured date")
    areas = spark.createDataFrame([(1, "North"), (2, "South"), (3, "East"), (4, "West")], "area_id bigint, area string")
    got = {r.Area: r.cluster for r in A.area_crime_mix_clusters(inc, areas, k=2).collect()}
    assert got["North"] == got["East"] and got["South"] == got["West"] and got["North"] != got["South"]


def test_forecast_of_a_flat_series_is_flat(spark):
    from datetime import date
    from blotter.plans.timeseries import monthly_count_forecast
    # Made-up cases: area 1 has exactly 5 cases in every month of 2021-2023.
    rows = [(m * 10 + k, 1, date(2021 + m // 12, m % 12 + 1, 1)) for m in range(36) for k in range(5)]
    inc = spark.createDataFrame(rows, "case_id bigint, area_id bigint, date_occured date")
    areas = spark.createDataFrame([(1, "North")], "area_id bigint, area string")
    out = monthly_count_forecast(inc, areas).orderBy("horizon").collect()
    assert [(r.Year, r.Month) for r in out] == [(2024, m) for m in range(1, 7)]
    assert all(abs(r.forecast_cases - 5.0) < 1e-6 for r in out)
