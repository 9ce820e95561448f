"""Breakdowns of case counts by area, crime type, premise, weapon and victim fields.

Every breakdown counts the fact by its code columns first and attaches
lookup labels to the aggregated rows (see ``operators.aggregates``). Ranking
and share windows run over those aggregated rows, whose number per group is
bounded by the lookups, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import iso_weekday, year_of
from blotter.functions.text import normalized_label
from blotter.operators.aggregates import join_lookup, pivot_count, rank_within, share_within
from blotter.operators.materialize import checkpointed
from blotter.plans.reports import area_premise_counts
from blotter.schema import ARREST_CODES
from blotter.sources.tables import Tables


def _area_crime_counts(incidents: DataFrame, crime_codes: DataFrame, areas: DataFrame) -> DataFrame:
    keyed = incidents.groupBy("area_id", "crime_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "area")
    labelled = join_lookup(labelled, crime_codes, "crime_id", "crime_id", "crime_desc")
    return labelled.groupBy(F.col("area").alias("Area"), F.col("crime_desc").alias("Crime")).agg(
        F.sum("n").alias("cases")
    )


def top_premises_per_area(
    incidents: DataFrame, premises: DataFrame, areas: DataFrame, k: int = 5
) -> DataFrame:
    """The k premise labels with most cases in each area; ties at the cut all kept."""
    counts = area_premise_counts(incidents, premises, areas).select(
        F.col("area").alias("Area"), F.col("premis_desc").alias("Premise"),
        F.col("n").alias("NumberOfCrimes"),
    )
    return rank_within(counts, ["Area"], "NumberOfCrimes", k)


def top_crimes_per_area(
    incidents: DataFrame, crime_codes: DataFrame, areas: DataFrame, k: int = 3
) -> DataFrame:
    """The k crime labels with most cases in each area; ties at the cut all kept."""
    counts = _area_crime_counts(incidents, crime_codes, areas).withColumnRenamed(
        "cases", "NumberOfCrimes"
    )
    return rank_within(counts, ["Area"], "NumberOfCrimes", k)


def top_crimes_per_year(incidents: DataFrame, crime_codes: DataFrame, k: int = 10) -> DataFrame:
    """The k crime labels with most cases in each year of occurrence."""
    keyed = (
        incidents.where(F.col("date_occured").isNotNull())
        .groupBy(year_of("date_occured").alias("Year"), "crime_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    counts = labelled.groupBy("Year", F.col("crime_desc").alias("Crime")).agg(
        F.sum("n").alias("NumberOfCrimes")
    )
    return rank_within(counts, ["Year"], "NumberOfCrimes", k)


def crime_share_by_area(incidents: DataFrame, crime_codes: DataFrame, areas: DataFrame) -> DataFrame:
    """Each crime label's share of the matched cases in its area."""
    counts = _area_crime_counts(incidents, crime_codes, areas)
    return share_within(counts, ["Area"], "cases", "share")


def weapon_usage_by_crime(incidents: DataFrame, crime_codes: DataFrame, weapons: DataFrame) -> DataFrame:
    """Cases per crime label and weapon label; rows without a matched weapon left out."""
    keyed = incidents.groupBy("crime_id", "Weapon_used_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    labelled = join_lookup(labelled, weapons, "Weapon_used_id", "weapon_id", "weapon")
    return labelled.groupBy(F.col("crime_desc").alias("Crime"), F.col("weapon").alias("Weapon")).agg(
        F.sum("n").alias("cases")
    )


def weapon_presence_rate(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Per crime label: cases, cases with any weapon recorded, and their ratio."""
    keyed = incidents.groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("Weapon_used_id").alias("w")
    )
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    return (
        labelled.groupBy(F.col("crime_desc").alias("Crime"))
        .agg(F.sum("n").alias("cases"), F.sum("w").alias("with_weapon"))
        .withColumn("rate", F.col("with_weapon") / F.col("cases"))
    )


def clearance_rate_by_area(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area label: cases, cases filed with an arrest status, and their ratio."""
    keyed = incidents.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("case_status_id").isin(*ARREST_CODES), 1)).alias("a"),
    )
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "area")
    return (
        labelled.groupBy(F.col("area").alias("Area"))
        .agg(F.sum("n").alias("cases"), F.sum("a").alias("arrests"))
        .withColumn("arrest_rate", F.col("arrests") / F.col("cases"))
    )


def victim_age_histogram(incidents: DataFrame) -> DataFrame:
    """Cases per victim sex code (as given) and ten-year age band."""
    band = (F.floor(F.col("victim_age") / 10) * 10).cast("int")
    return incidents.groupBy(F.col("victim_sex").alias("Sex"), band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("cases")
    )


def day_of_week_counts(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Cases per area label and ISO weekday of occurrence."""
    keyed = (
        incidents.where(F.col("date_occured").isNotNull())
        .groupBy("area_id", iso_weekday("date_occured").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "area")
    return labelled.groupBy(F.col("area").alias("Area"), "weekday").agg(F.sum("n").alias("cases"))


def descent_by_area_counts(incidents: DataFrame, areas: DataFrame, descents: DataFrame) -> DataFrame:
    """Cases per area label and victim descent label (exact code match)."""
    keyed = incidents.groupBy("area_id", "victim_descent_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, areas, "area_id", "area_id", "area")
    labelled = join_lookup(labelled, descents, "victim_descent_id", "descent_id", "descent")
    return labelled.groupBy(F.col("area").alias("Area"), F.col("descent").alias("Descent")).agg(
        F.sum("n").alias("cases")
    )


def first_last_occurrence(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Per crime label: cases and the first and last day of occurrence."""
    keyed = incidents.groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_occured").alias("lo"), F.max("date_occured").alias("hi")
    )
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    return labelled.groupBy(F.col("crime_desc").alias("Crime")).agg(
        F.sum("n").alias("cases"), F.min("lo").alias("first_date"), F.max("hi").alias("last_date")
    )


def codes_never_used(lookup: DataFrame, key: str, label: str, incidents: DataFrame, fact_key: str) -> DataFrame:
    """Lookup rows whose key no fact row uses (nulls in the fact match nothing)."""
    used = incidents.where(F.col(fact_key).isNotNull()).select(F.col(fact_key).alias("__used")).distinct()
    return lookup.join(used, lookup[key] == used["__used"], "left_anti").select(key, label)


def crime_codes_never_reported(crime_codes: DataFrame, incidents: DataFrame) -> DataFrame:
    return codes_never_used(crime_codes, "crime_id", "crime_desc", incidents, "crime_id")


def premises_never_used(premises: DataFrame, incidents: DataFrame) -> DataFrame:
    return codes_never_used(premises, "premis_id", "premis_desc", incidents, "premis_id")


def normalized_premise_counts(incidents: DataFrame, premises: DataFrame) -> DataFrame:
    """Cases per premise label after NFKC, trimming, space collapsing and upper-casing."""
    keyed = incidents.groupBy("premis_id").agg(F.count(F.lit(1)).alias("n"))
    clean = premises.select("premis_id", normalized_label("premis_desc").alias("Premise"))
    joined = join_lookup(keyed, clean, "premis_id", "premis_id", "Premise")
    return joined.groupBy("Premise").agg(
        F.sum("n").alias("cases"), F.countDistinct("premis_id").alias("codes")
    )


def victim_sex_by_crime_matrix(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Per crime label, cases by victim sex code F, M, X and everything else."""
    keyed = incidents.groupBy("crime_id", "victim_sex").agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    sex = F.col("victim_sex")
    cells = [
        F.sum(F.when(sex == code, F.col("n")).otherwise(0)).cast("long").alias(code)
        for code in ("F", "M", "X")
    ]
    other = F.sum(
        F.when(sex.isNull() | ~sex.isin("F", "M", "X"), F.col("n")).otherwise(0)
    ).cast("long").alias("other")
    return labelled.groupBy(F.col("crime_desc").alias("Crime")).agg(*cells, other)


def _area_year_groups(incidents: DataFrame, areas: DataFrame, *aggs) -> DataFrame:
    keyed = (
        incidents.where(F.col("date_occured").isNotNull())
        .groupBy("area_id", year_of("date_occured").alias("Year"))
        .agg(*aggs)
    )
    return join_lookup(keyed, areas, "area_id", "area_id", "area").withColumnRenamed("area", "Area")


def area_year_matrix(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Cases per area label (rows) and year (one BIGINT column each), 0 where none."""
    groups = _area_year_groups(incidents, areas, F.count(F.lit(1)).alias("n"))
    cells = checkpointed(groups.groupBy("Area", "Year").agg(F.sum("n").alias("n")))
    return pivot_count(cells, ["Area"], "Year", "n").orderBy(F.asc_nulls_first("Area"))


def mean_age_area_year_matrix(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean victim age per area label and year, rounded half to even, empty cells 0."""
    groups = _area_year_groups(
        incidents.where(F.col("victim_age").isNotNull()),
        areas,
        F.sum("victim_age").alias("s"),
        F.count(F.lit(1)).alias("c"),
    )
    cells = checkpointed(
        groups.groupBy("Area", "Year").agg((F.sum("s") / F.sum("c")).alias("mean_age"))
    )
    wide = cells.groupBy("Area").pivot("Year").agg(F.first("mean_age"))
    years = [c for c in wide.columns if c != "Area"]
    return wide.select(
        "Area",
        *[F.coalesce(F.bround(F.col(f"`{y}`"), 0), F.lit(0.0)).cast("long").alias(y) for y in years],
    ).orderBy(F.asc_nulls_first("Area"))


def weapon_share_trend(incidents: DataFrame, weapons: DataFrame) -> DataFrame:
    """Per weapon label and year: cases, and their share of the year's cases with a recorded weapon.

    Every label that occurs has a row for every year with recorded weapons.
    Codes missing from the lookup have no row but count in the year's total.
    """
    armed = incidents.where(F.col("date_occured").isNotNull() & F.col("Weapon_used_id").isNotNull())
    # One row per weapon code and year from here on.
    counts = checkpointed(
        armed.groupBy("Weapon_used_id", year_of("date_occured").alias("Year")).agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("Year").agg(F.sum("n").alias("total"))
    labelled = join_lookup(counts, weapons, "Weapon_used_id", "weapon_id", "weapon", alias="Weapon")
    years = labelled.select("Weapon").distinct().crossJoin(totals.select("Year", F.lit(0).cast("long").alias("n")))
    cases = labelled.select("Weapon", "Year", "n").unionByName(years).groupBy("Weapon", "Year").agg(F.sum("n").alias("cases"))
    return cases.join(totals, "Year").select("Weapon", "Year", "cases", (F.col("cases") / F.col("total")).alias("share"))


# Entry points over a folder of stored tables.

def run_top_premises_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_premises_per_area(t.incidents, t.premises, t.areas)


def run_top_crimes_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_crimes_per_area(t.incidents, t.crime_codes, t.areas)


def run_top_crimes_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_crimes_per_year(t.incidents, t.crime_codes)


def run_crime_share_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crime_share_by_area(t.incidents, t.crime_codes, t.areas)


def run_weapon_usage_by_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weapon_usage_by_crime(t.incidents, t.crime_codes, t.weapons)


def run_weapon_presence_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weapon_presence_rate(t.incidents, t.crime_codes)


def run_clearance_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return clearance_rate_by_area(t.incidents, t.areas)


def run_victim_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return victim_age_histogram(Tables(spark, tables_dir).incidents)


def run_day_of_week_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return day_of_week_counts(t.incidents, t.areas)


def run_descent_by_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return descent_by_area_counts(t.incidents, t.areas, t.descents)


def run_first_last_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_last_occurrence(t.incidents, t.crime_codes)


def run_crime_codes_never_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crime_codes_never_reported(t.crime_codes, t.incidents)


def run_premises_never_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return premises_never_used(t.premises, t.incidents)


def run_normalized_premise_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return normalized_premise_counts(t.incidents, t.premises)


def run_victim_sex_by_crime_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return victim_sex_by_crime_matrix(t.incidents, t.crime_codes)


def run_area_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return area_year_matrix(t.incidents, t.areas)


def run_mean_age_area_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mean_age_area_year_matrix(t.incidents, t.areas)


def run_weapon_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return weapon_share_trend(t.incidents, t.weapons)
