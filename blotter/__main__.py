"""Run any query over a folder of stored tables from the command line.

    python -m blotter list
    python -m blotter run top_crime_types --tables /data/incidents
    python -m blotter run crime_series_linking --tables /data/incidents --out /results/series
    python -m blotter explain crimes_per_area_premise --tables /data/incidents

Every ``run_<name>(spark, tables_dir)`` function of the query modules is a
query named ``<name>``. Without ``--out`` the first rows are shown; with it
the whole result is written as parquet.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (
    analytics,
    breakdowns,
    case_loads,
    case_reviews,
    cases,
    estimates,
    intake,
    job,
    primitives,
    quality,
    reports,
    timeseries,
)

MODULES = [reports, breakdowns, cases, case_loads, case_reviews, quality, timeseries, intake, estimates, analytics, job, primitives]


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    out = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_") and attr not in ("run_incident_report_job", "run_folder_report_job"):
                out[attr[len("run_"):]] = getattr(module, attr)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    explain = sub.add_parser("explain", help="print the formatted physical plan of one query")
    explain.add_argument("name")
    explain.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    if args.name not in queries:
        parser.error(f"unknown query {args.name!r}; see 'python -m blotter list'")
    spark = SparkSession.builder.appName(f"blotter-{args.name}").getOrCreate()
    result = queries[args.name](spark, args.tables)
    if args.command == "explain":
        result.explain(mode="formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
