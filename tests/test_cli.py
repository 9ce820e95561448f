"""The command-line runner finds every query and runs one by name."""

from __future__ import annotations

import contextlib
import io

from blotter.__main__ import available, main
from tests.conftest import data_dir


def test_lists_the_queries():
    names = set(available())
    assert {"top_crime_types", "case_status_history", "parse_intake_files", "area_day_spike_alerts",
            "arrest_outcome_model", "status_dwell_times"} <= names


def test_runs_a_query_by_name(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["run", "crimes_per_month", "--tables", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "CrimesPerMonth" in out.getvalue()
