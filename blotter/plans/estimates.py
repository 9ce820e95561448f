"""Cheap estimates over the case table: distinct counts, quantiles, heavy hitters, samples.

All are single-pass, mergeable aggregates: HyperLogLog++ sketches for distinct
counts and Greenwald-Khanna summaries for quantiles, each combined map-side
and merged after the shuffle, so memory per group is bounded by the sketch,
not by the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import Tables

SAMPLE_SEED = 20240701


def approx_distinct_cases_per_area(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct case numbers per area (HyperLogLog++, relative std. error ``rsd``)."""
    return incidents.groupBy("area_id").agg(
        F.approx_count_distinct("case_id", rsd=rsd).cast("double").alias("est_cases")
    )


def approx_victim_age_quantiles(incidents: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of victim age per crime code (rank error at most n / accuracy)."""
    q = F.percentile_approx("victim_age", [0.25, 0.5, 0.75], accuracy)
    return (
        incidents.where(F.col("victim_age").isNotNull())
        .groupBy("crime_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("crime_id", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    )


def approx_top_crime_types(incidents: DataFrame, support: float = 0.01) -> DataFrame:
    """Crime codes holding at least ``support`` of the cases with a crime code.

    Counting by code is one pass with map-side combining; the code space is
    bounded, so the counted rows are few and the total is a window over them.
    """
    counts = incidents.where(F.col("crime_id").isNotNull()).groupBy("crime_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("__total", total)
        .where(F.col("n") >= F.lit(support) * F.col("__total"))
        .select("crime_id", F.col("n").cast("double").alias("est_cases"))
    )


def stratified_case_sample(incidents: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every row kept independently with probability ``fraction``, so each area is sampled alike.

    ``incidents`` must be read from files: a row is drawn by a hash of the seed,
    its file's name and its place in the file, so the same seed gives the same
    sample however the files are split into tasks.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return incidents.where(drawn < int(fraction * (1 << 40)))


# Entry points over a folder of stored tables.

def run_approx_distinct_cases_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_cases_per_area(Tables(spark, tables_dir).incidents)


def run_approx_victim_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_victim_age_quantiles(Tables(spark, tables_dir).incidents)


def run_approx_top_crime_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_crime_types(Tables(spark, tables_dir).incidents)


def run_stratified_case_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_case_sample(Tables(spark, tables_dir).incidents)
