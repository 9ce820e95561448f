"""Quality audits against their SQL statements, plus their laws."""

from __future__ import annotations

import pytest

from blotter.plans import quality as Q
from blotter.plans import sql_statement
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

QUERIES = {
    "orphan_key_report": Q.run_orphan_key_report,
    "column_null_profile": Q.run_column_null_profile,
    "lookup_label_audit": Q.run_lookup_label_audit,
    "victim_field_outliers": Q.run_victim_field_outliers,
    "reporting_delay_profile": Q.run_reporting_delay_profile,
    "date_sanity_report": Q.run_date_sanity_report,
    "duplicate_case_report": Q.run_duplicate_case_report,
    "update_feed_audit": Q.run_update_feed_audit,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, name, folder):
    tables = data_dir(folder)
    df = QUERIES[name](spark, tables)
    cols, expected = rows_of_sql(duck(tables), sql_statement(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)


def test_orphan_rows_sum_to_table(spark):
    tables = data_dir("odd")
    total = spark.read.parquet(f"{tables}/incidents.parquet").count()
    for r in Q.run_orphan_key_report(spark, tables).collect():
        assert r.null_rows + r.matched_rows + r.orphan_rows == total


def test_percentiles_on_small_groups(spark):
    from blotter.operators.percentiles import nearest_rank_percentiles, value_counts
    rows = [("a", v) for v in [5, 1, 3, 2, 4]] + [("b", 7)] + [(None, v) for v in [1, 1, 2, 9]]
    df = spark.createDataFrame(rows, "g string, v int")
    out = nearest_rank_percentiles(value_counts(df, ["g"], "v"), ["g"], "v",
                                   {"p50": "1/2", "p90": "9/10"}).collect()
    got = {r.g: (r.n, r.p50, r.p90) for r in out}
    assert got == {"a": (5, 3, 5), "b": (1, 7, 7), None: (4, 1, 9)}
