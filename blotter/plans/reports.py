"""The five published count reports, the month-by-year matrix and their variants.

Counting rules are part of each report's meaning and are kept exactly:

* crimes_per_area_premise counts the premise key, so a premise with a null
  label still gets its true count;
* top_crime_types counts the crime label, so the null-label group counts 0;
* crimes_per_month counts the month of the date, so null dates give one row
  (null, null, 0);
* case_status_per_crime counts the status label (null status label -> 0);
* victim_profile_cube counts the fact's crime_id, codes unchecked.

Groups are by label text as stored, so codes sharing a label merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import month_of, year_of
from blotter.operators.aggregates import (
    cube_sum,
    join_lookup,
    pivot_mean_rounded,
    top_k,
)
from blotter.operators.materialize import checkpointed
from blotter.sources.tables import Tables


def area_premise_counts(incidents: DataFrame, premises: DataFrame, areas: DataFrame) -> DataFrame:
    """(area, premis_desc, n): rows whose area and premise both match a lookup."""
    keyed = incidents.groupBy("area_id", "premis_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "area")
    labelled = join_lookup(labelled, premises, "premis_id", "premis_id", "premis_desc")
    return labelled.groupBy("area", "premis_desc").agg(F.sum("n").alias("n"))


def crimes_per_area_premise(incidents: DataFrame, premises: DataFrame, areas: DataFrame) -> DataFrame:
    """Cases per area label and premise label; area ascending, then count descending."""
    counts = area_premise_counts(incidents, premises, areas)
    return counts.select(
        F.col("area").alias("Area"),
        F.col("premis_desc").alias("Premise"),
        F.col("n").alias("NumberOfCrimes"),
    ).orderBy(F.asc_nulls_first("Area"), F.desc("NumberOfCrimes"), F.asc_nulls_first("Premise"))


def preview_area_report(
    incidents: DataFrame, premises: DataFrame, areas: DataFrame, n: int = 20
) -> DataFrame:
    """The first n rows of crimes_per_area_premise in its order (console preview)."""
    return crimes_per_area_premise(incidents, premises, areas).limit(n)


def crime_label_counts(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """(crime_desc, rows) over rows whose crime code matches the lookup."""
    keyed = incidents.groupBy("crime_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    return labelled.groupBy("crime_desc").agg(F.sum("n").alias("rows"))


def top_crime_types(incidents: DataFrame, crime_codes: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent crime labels; the null label counts 0."""
    counts = crime_label_counts(incidents, crime_codes).select(
        F.col("crime_desc").alias("Top10Crimes"),
        F.when(F.col("crime_desc").isNotNull(), F.col("rows")).otherwise(F.lit(0)).cast("long")
        .alias("NumberOfCrimes"),
    )
    return top_k(counts, k, [F.desc("NumberOfCrimes"), F.asc_nulls_first("Top10Crimes")])


def crimes_per_month(incidents: DataFrame) -> DataFrame:
    """Cases per (Year, Month) of occurrence; null dates form (null, null, 0)."""
    return (
        incidents.groupBy(year_of("date_occured").alias("Year"), month_of("date_occured").alias("Month"))
        .agg(F.count(month_of("date_occured")).alias("CrimesPerMonth"))
        .orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))
    )


def case_status_per_crime(
    incidents: DataFrame, crime_codes: DataFrame, case_statuses: DataFrame
) -> DataFrame:
    """Cases per crime label and status label; a null status label counts 0."""
    keyed = incidents.groupBy("crime_id", "case_status_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    labelled = join_lookup(labelled, case_statuses, "case_status_id", "status_id", "status_desc")
    return (
        labelled.groupBy(F.col("crime_desc").alias("Crime"), F.col("status_desc").alias("CaseStatus"))
        .agg(F.sum(F.when(F.col("status_desc").isNotNull(), F.col("n")).otherwise(0)).cast("long")
             .alias("NumberOfCrimes"))
        .orderBy(F.asc_nulls_first("Crime"), F.asc_nulls_first("CaseStatus"))
    )


def _victim_profile_groups(incidents: DataFrame, descents: DataFrame) -> DataFrame:
    keyed = incidents.groupBy("victim_descent_id", "victim_sex", "victim_age").agg(
        F.count("crime_id").alias("n")
    )
    labelled = join_lookup(keyed, descents, "victim_descent_id", "descent_id", "descent")
    return labelled.select(
        F.col("descent").alias("Descent"),
        F.col("victim_sex").alias("Sex"),
        F.col("victim_age").alias("Age"),
        "n",
    )


def victim_profile_cube(incidents: DataFrame, descents: DataFrame) -> DataFrame:
    """Counts over all 8 subsets of (descent label, sex, age). A multiset: not deduplicated."""
    groups = _victim_profile_groups(incidents, descents)
    return cube_sum(groups, ["Descent", "Sex", "Age"], "n", "NumberOfCrimes")


def victim_profile_cube_marked(incidents: DataFrame, descents: DataFrame) -> DataFrame:
    """The victim cube plus a grouping marker (bits: descent 4, sex 2, age 1)."""
    groups = _victim_profile_groups(incidents, descents)
    cube = cube_sum(groups, ["Descent", "Sex", "Age"], "n", "NumberOfCrimes", marker="grouping")
    return cube.select("Descent", "Sex", "Age", F.col("grouping").cast("long"), "NumberOfCrimes")


def month_year_matrix(monthly: DataFrame, years: list[int] | None = None) -> DataFrame:
    """crimes_per_month as a matrix: a row per month, a BIGINT column per year, 0 in gaps."""
    if years is None:
        monthly = checkpointed(monthly)
    wide = pivot_mean_rounded(monthly, ["Month"], "Year", "CrimesPerMonth", years)
    return wide.orderBy("Month")


def crimes_per_area(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Cases per area label, most first."""
    keyed = incidents.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "area")
    return (
        labelled.groupBy(F.col("area").alias("Area"))
        .agg(F.sum("n").alias("NumberOfCrimes"))
        .orderBy(F.desc("NumberOfCrimes"), F.asc_nulls_first("Area"))
    )


def area_premise_rollup(incidents: DataFrame, premises: DataFrame, areas: DataFrame) -> DataFrame:
    """Area/premise counts with per-area subtotals and a grand total, marked by level."""
    counts = area_premise_counts(incidents, premises, areas)
    rolled = counts.rollup("area", "premis_desc").agg(
        F.grouping_id("area", "premis_desc").alias("gid"), F.sum("n").alias("NumberOfCrimes")
    )
    level = (
        F.when(F.col("gid") == 0, "premise").when(F.col("gid") == 1, "area").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.col("area").alias("Area"),
        F.col("premis_desc").alias("Premise"),
        F.col("NumberOfCrimes").cast("long"),
    )


def report_set(
    incidents: DataFrame,
    areas: DataFrame,
    premises: DataFrame,
    crime_codes: DataFrame,
    descents: DataFrame,
    case_statuses: DataFrame,
) -> dict[str, DataFrame]:
    """The five published reports by name."""
    return {
        "crimes_per_area_premise": crimes_per_area_premise(incidents, premises, areas),
        "top_crime_types": top_crime_types(incidents, crime_codes),
        "crimes_per_month": crimes_per_month(incidents),
        "case_status_per_crime": case_status_per_crime(incidents, crime_codes, case_statuses),
        "victim_profile_cube": victim_profile_cube(incidents, descents),
    }


# Entry points over a folder of stored tables.

def run_crimes_per_area_premise(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crimes_per_area_premise(t.incidents, t.premises, t.areas)


def run_preview_area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return preview_area_report(t.incidents, t.premises, t.areas)


def run_top_crime_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_crime_types(t.incidents, t.crime_codes)


def run_crimes_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crimes_per_month(Tables(spark, tables_dir).incidents)


def run_case_status_per_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return case_status_per_crime(t.incidents, t.crime_codes, t.case_statuses)


def run_victim_profile_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return victim_profile_cube(t.incidents, t.descents)


def run_victim_profile_cube_marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return victim_profile_cube_marked(t.incidents, t.descents)


def run_month_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_year_matrix(crimes_per_month(Tables(spark, tables_dir).incidents))


def run_crimes_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crimes_per_area(t.incidents, t.areas)


def run_area_premise_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return area_premise_rollup(t.incidents, t.premises, t.areas)
