"""Publishing tables and reports to SQL under the names analysts know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import INPUT_VIEWS, REPORT_NAMES


def register_tables(tables: dict[str, DataFrame]) -> list[str]:
    """Register the inputs as CriminalCases, Areas, Premises, Crimes, Weapons, VictimDescent, CaseStatus."""
    names = []
    for table, view in INPUT_VIEWS.items():
        if table in tables:
            tables[table].createOrReplaceTempView(view)
            names.append(view)
    return names


def register_reports(reports: dict[str, DataFrame]) -> list[str]:
    """Register each report under its published result view name."""
    names = []
    for report, df in reports.items():
        view = REPORT_NAMES[report][0]
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def sql_over_views(spark: SparkSession, text: str) -> DataFrame:
    """Evaluate an analyst's SQL text against the registered views."""
    return spark.sql(text)


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """(view_name, rows) for each view, computed in one job."""
    parts = [
        spark.sql(f"SELECT '{v}' AS view_name, count(*) AS rows FROM `{v}`") for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
