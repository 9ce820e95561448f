"""The building blocks of the reports, each runnable on its own over the stored tables.

These are the operators the reports are made of -- lookup joins, keyed
counts, the cube, the pivot, sorts and top-k, calendar functions -- exposed
as small queries so each can be inspected (``explain``) and timed alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import month_of, year_of
from blotter.operators.aggregates import join_lookup, pivot_mean_rounded, top_k
from blotter.plans import reports
from blotter.sinks.csv import preview
from blotter.sources.tables import Tables
from blotter.sources.views import register_reports, register_tables, view_row_counts


def project_alias(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Select expressions under new names, in the given order."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(a) for a, c in columns.items()])


def run_project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc = Tables(spark, tables_dir).incidents
    return project_alias(inc, {"Case": "case_id", "Sex": "victim_sex", "Age": "victim_age"})


def run_join_int_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with their crime label: inner join on the integer crime code."""
    t = Tables(spark, tables_dir)
    return join_lookup(t.incidents.select("case_id", "crime_id"), t.crime_codes, "crime_id", "crime_id", "crime_desc")


def run_join_string_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with their status label: inner join on differently named text keys."""
    t = Tables(spark, tables_dir)
    return join_lookup(
        t.incidents.select("case_id", "case_status_id"), t.case_statuses, "case_status_id", "status_id", "status_desc"
    )


def run_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with area and premise labels; a case must match both lookups."""
    t = Tables(spark, tables_dir)
    cases = t.incidents.select("case_id", "area_id", "premis_id")
    joined = join_lookup(cases, t.areas, "area_id", "area_id", "area")
    return join_lookup(joined, t.premises, "premis_id", "premis_id", "premis_desc")


def run_count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null crime labels counted per crime label."""
    t = Tables(spark, tables_dir)
    counts = reports.crime_label_counts(t.incidents, t.crime_codes)
    return counts.select(
        "crime_desc",
        F.when(F.col("crime_desc").isNotNull(), F.col("rows")).otherwise(0).cast("long").alias("n"),
    )


def run_count_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premise keys counted per (area label, premise label)."""
    t = Tables(spark, tables_dir)
    return reports.area_premise_counts(t.incidents, t.premises, t.areas)


def run_count_by_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of occurrence counted per computed (year, month)."""
    inc = Tables(spark, tables_dir).incidents
    return inc.groupBy(year_of("date_occured").alias("y"), month_of("date_occured").alias("m")).agg(
        F.count(month_of("date_occured")).alias("n")
    )


def run_cube_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.victim_profile_cube(t.incidents, t.descents)


def run_pivot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly count per (month, year) as a month-by-year matrix."""
    monthly = reports.crimes_per_month(Tables(spark, tables_dir).incidents)
    return pivot_mean_rounded(monthly, ["Month"], "Year", "CrimesPerMonth")


def run_sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.case_status_per_crime(t.incidents, t.crime_codes, t.case_statuses)


def run_sort_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.crimes_per_area_premise(t.incidents, t.premises, t.areas)


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten areas with the most cases (ties broken by area label)."""
    t = Tables(spark, tables_dir)
    counts = reports.crimes_per_area(t.incidents, t.areas)
    return top_k(counts, 10, [F.desc("NumberOfCrimes"), F.asc_nulls_first("Area")])


def run_extract_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc = Tables(spark, tables_dir).incidents
    return inc.select("case_id", year_of("date_occured").alias("Year"))


def run_extract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc = Tables(spark, tables_dir).incidents
    return inc.select("case_id", month_of("date_occured").alias("Month"))


def run_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing victim ages and weapons replaced by 0."""
    inc = Tables(spark, tables_dir).incidents
    return inc.select("case_id", "victim_age", "Weapon_used_id").na.fill(0, subset=["victim_age", "Weapon_used_id"])


def run_round_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean victim age per area, rounded half to even (null stays null)."""
    inc = Tables(spark, tables_dir).incidents
    return inc.groupBy("area_id").agg(F.bround(F.avg("victim_age"), 0).cast("long").alias("mean_age"))


def run_register_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return view_row_counts(spark, register_tables({"incidents": t.incidents, **t.lookups()}))


def run_register_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    views = register_reports(reports.report_set(
        t.incidents, t.areas, t.premises, t.crime_codes, t.descents, t.case_statuses
    ))
    return view_row_counts(spark, views)


def run_preview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return preview(reports.crimes_per_area_premise(t.incidents, t.premises, t.areas))
