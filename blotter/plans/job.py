"""The incident reporting job and its publishing steps.

``run_incident_report_job`` is the whole job: load the raw case export files
and the six lookups with declared schemas, expose them to SQL under the
established view names, compute the five count reports, publish them as views
and as five named CSV exports, and return one row per report. It can be run
from the command line with ``python -m blotter.plans.job``; any failure ends
the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.materialize import stored
from blotter.plans.intake import parse_intake_files
from blotter.plans.reports import crimes_per_month, report_set
from blotter.schema import LOOKUPS, REPORT_NAMES
from blotter.sinks.csv import export_named_reports, read_csv, write_csv
from blotter.sources.delimited import STAR_FILES, load_star_schema, read_delimited
from blotter.sources.exports import read_export_folder
from blotter.sources.tables import Tables, read_table
from blotter.sources.views import register_reports, register_tables, sql_over_views, view_row_counts
from blotter.storage import FileSystem, fresh_dir

EXPORT_NAMES = {report: names[1] for report, names in REPORT_NAMES.items()}


def load_lookups(spark: SparkSession, lookup_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The six lookups with declared schemas; fails if any is missing.

    ``fmt="parquet"`` reads stored tables (``<name>.parquet``); ``fmt="csv"``
    reads the pipe-delimited files of the classic file layout.
    """
    fs = FileSystem(spark, lookup_dir)
    out = {}
    for name in LOOKUPS:
        if fmt == "csv":
            path = f"{lookup_dir}/{STAR_FILES[name][0]}"
            if not fs.exists(path):
                raise FileNotFoundError(f"missing lookup file: {path}")
            out[name] = read_delimited(spark, path, STAR_FILES[name][1])
        else:
            path = f"{lookup_dir}/{name}.parquet"
            if not fs.exists(path):
                raise FileNotFoundError(f"missing lookup table: {path}")
            out[name] = read_table(spark, lookup_dir, name)
    return out


def exported_row_counts(spark: SparkSession, reports: dict[str, DataFrame], paths: dict[str, str]) -> DataFrame:
    """(report, export_name, rows, cases) read back from each export, in one job.

    ``cases`` is the sum of the report's count, its last column.
    """
    parts = []
    for report, path in paths.items():
        back = read_csv(spark, path, reports[report].schema)
        total = F.coalesce(F.sum(F.col(back.columns[-1])), F.lit(0)).cast("long")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"), total.alias("cases")).select(
            F.lit(report).alias("report"), F.lit(EXPORT_NAMES[report]).alias("export_name"), "rows", "cases"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Register inputs and reports as views, export the reports, return (report, export_name, rows, cases)."""
    register_tables(tables)
    reports = report_set(
        spark.table("CriminalCases"), spark.table("Areas"), spark.table("Premises"),
        spark.table("Crimes"), spark.table("VictimDescent"), spark.table("CaseStatus"),
    )
    # Each report feeds a view, an export and a count; keep the small results.
    reports = {name: df.persist() for name, df in reports.items()}
    register_reports(reports)
    paths = export_named_reports(reports, out_dir, EXPORT_NAMES)
    counts = exported_row_counts(spark, reports, paths).collect()
    for df in reports.values():
        df.unpersist()
    schema = "report string, export_name string, rows bigint, cases bigint"
    return spark.createDataFrame([tuple(r) for r in counts], schema)


def run_incident_report_job(
    spark: SparkSession, intake_dir: str, lookup_dir: str, out_dir: str, lookup_format: str = "parquet"
) -> DataFrame:
    """The whole job from raw export files and lookups to five named exports.

    The export files are read and parsed once into a parquet table under the
    session's checkpoint folder; the five reports then read only the columns
    they need from it instead of re-parsing the text each time.
    """
    lines = read_export_folder(spark, intake_dir)
    lookups = load_lookups(spark, lookup_dir, lookup_format)
    fact = stored(parse_intake_files(lines).drop("file_name", "line_no"), "report_job_cases")
    return publish_reports(spark, {"incidents": fact, **lookups}, out_dir).drop("cases")


def run_folder_report_job(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """The whole job over one folder holding the case file and its six lookup files.

    The folder has the classic layout of ``sources.delimited.STAR_FILES``; each
    input may be one file or a folder of part files. A missing input stops the
    job before anything is read or replaced. Returns (report, export_name,
    rows, cases), one row per export.
    """
    tables = load_star_schema(spark, in_dir)
    # Five reports read the cases: parse the text once.
    return publish_reports(spark, tables | {"incidents": stored(tables["incidents"], "report_job_cases")}, out_dir)


def export_reports_over_table(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """The five reports over the stored case table, exported; (export_name, rows) read back."""
    reports = report_set(
        tables.incidents, tables.areas, tables.premises, tables.crime_codes, tables.descents,
        tables.case_statuses,
    )
    paths = export_named_reports(reports, out_dir, EXPORT_NAMES)
    return exported_row_counts(spark, reports, paths).select("export_name", "rows")


MONTH_REPORT = T.StructType([
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("CrimesPerMonth", T.LongType()),
])


def append_report_twice(spark: SparkSession, incidents: DataFrame, folder: str) -> DataFrame:
    """Append the monthly report to a folder on two runs and read the folder back."""
    for _ in range(2):
        write_csv(crimes_per_month(incidents), folder, mode="append")
    return read_csv(spark, folder, MONTH_REPORT)


ANALYST_SQL = """
SELECT a.area AS Area, CAST(year(c.date_occured) AS INT) AS Year, count(*) AS cases,
       count_if(c.case_status_id IN ('AR', 'JR')) AS arrests
FROM CriminalCases c JOIN Areas a ON c.area_id = a.area_id
WHERE c.date_occured IS NOT NULL
GROUP BY a.area, year(c.date_occured)
"""


# Entry points over a folder of stored tables.

def run_export_named_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_reports_over_table(spark, Tables(spark, tables_dir), fresh_dir(spark, "exports"))


def run_append_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return append_report_twice(spark, Tables(spark, tables_dir).incidents, fresh_dir(spark, "appended"))


def run_register_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    tables = {"incidents": t.incidents, **t.lookups()}
    views = register_tables(tables)
    views += register_reports(report_set(
        t.incidents, t.areas, t.premises, t.crime_codes, t.descents, t.case_statuses
    ))
    return view_row_counts(spark, views)


def run_adhoc_sql_over_views(spark: SparkSession, tables_dir: str, text: str = ANALYST_SQL) -> DataFrame:
    t = Tables(spark, tables_dir)
    register_tables({"incidents": t.incidents, **t.lookups()})
    return sql_over_views(spark, text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run the incident reporting job.")
    parser.add_argument("--folder", help="one folder holding criminal_cases.csv and the six lookup files")
    parser.add_argument("--intake", help="folder of raw pipe-delimited case export files")
    parser.add_argument("--lookups", help="folder holding the six lookups (with --intake)")
    parser.add_argument("--lookup-format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--out", required=True, help="folder receiving the five named exports")
    args = parser.parse_args(argv)
    if bool(args.folder) == bool(args.intake) or bool(args.intake) != bool(args.lookups):
        parser.error("give either --folder, or --intake with --lookups")
    spark = SparkSession.builder.appName("incident-report-job").getOrCreate()
    if args.folder:
        result = run_folder_report_job(spark, args.folder, args.out)
    else:
        result = run_incident_report_job(spark, args.intake, args.lookups, args.out, args.lookup_format)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
