"""Physical plan shape: pruned scans, pushed filters, broadcast lookups, no Python on fact rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from blotter.plans import breakdowns as B
from blotter.plans import cases as C
from blotter.plans import reports as R
from tests.conftest import data_dir


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def details(plan: str) -> str:
    """The numbered node descriptions, listed from the scans upwards."""
    return plan[plan.index("\n(1) "):]


def incident_read_schemas(plan: str) -> list[str]:
    blocks = plan.split("Scan parquet")
    return [re.search(r"ReadSchema: struct<([^>]*)>", b).group(1)
            for b in blocks[1:] if "incidents.parquet" in b]


@pytest.mark.parametrize("fn, columns", [
    (R.run_crimes_per_area_premise, {"area_id", "premis_id"}),
    (R.run_top_crime_types, {"crime_id"}),
    (R.run_crimes_per_month, {"date_occured"}),
    (R.run_case_status_per_crime, {"crime_id", "case_status_id"}),
    (R.run_victim_profile_cube, {"crime_id", "victim_age", "victim_sex", "victim_descent_id"}),
    (B.run_weapon_usage_by_crime, {"crime_id", "Weapon_used_id"}),
])
def test_fact_scan_reads_only_needed_columns(spark, fn, columns):
    plan = formatted_plan(fn(spark, data_dir("sf0.001")))
    schemas = incident_read_schemas(plan)
    assert schemas
    for schema in schemas:
        assert {f.split(":")[0] for f in schema.split(",")} == columns


def test_lookups_are_broadcast_after_aggregation(spark):
    plan = formatted_plan(R.run_crimes_per_area_premise(spark, data_dir("sf0.001")))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 2
    assert "PushedFilters: [IsNotNull(area_id), IsNotNull(premis_id)]" in plan
    # The fact is partially aggregated before any exchange.
    nodes = details(plan)
    assert nodes.index("partial_count") < nodes.index("Exchange")


@pytest.mark.parametrize("fn", [
    R.run_crimes_per_area_premise, R.run_victim_profile_cube, B.run_normalized_premise_counts,
    B.run_area_year_matrix, C.run_days_to_arrest,
])
def test_no_python_on_fact_rows(spark, fn):
    plan = formatted_plan(fn(spark, data_dir("sf0.001")))
    for block in re.split(r"\n\(\d+\) ", plan):
        if block.startswith("ArrowEvalPython") or block.startswith("BatchEvalPython"):
            assert "incidents" not in block


def test_latest_versions_combine_before_shuffle(spark):
    plan = formatted_plan(C.latest_case_versions(spark.read.parquet(f"{data_dir('sf0.001')}/incidents.parquet")))
    nodes = details(plan)
    assert "partial_max" in nodes and nodes.index("partial_max") < nodes.index("Exchange")
    assert "Window" not in plan
