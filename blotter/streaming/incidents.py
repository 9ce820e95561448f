"""Streaming jobs over case records as they are filed.

Case records land as parquet files in a folder; each job keeps a stored
result current and can be stopped and restarted at any point:

* running counts per crime label (all labels, not only the current ten);
* running monthly totals, late rows included in their month;
* on-time counts per area and day, with late records routed to a side table;
* spike alerts per area and day, refreshed after every micro-batch.

The two running totals use Spark's stateful streaming aggregation (the
state store is part of the checkpoint) and publish the complete, bounded
state -- one row per label or month -- as a new snapshot after each
micro-batch. The late-record split is stateless: each micro-batch writes
its own partition of counts and of late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import month_of, year_of
from blotter.operators.aggregates import join_lookup, top_k
from blotter.plans.timeseries import spike_alerts_from_daily
from blotter.schema import INCIDENTS
from blotter.sinks.snapshots import SnapshotTable
from blotter.streaming.common import BATCH, run_until_caught_up, write_batch_partition


def incident_stream(spark: SparkSession, folder: str, max_files_per_batch: int = 1) -> DataFrame:
    """Case records from parquet files landing in ``folder``, oldest files first."""
    return (
        spark.readStream.schema(INCIDENTS)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(folder)
    )


def _publish_state(spark: SparkSession, path: str):
    table = SnapshotTable(spark, path)

    def handle(state: DataFrame, batch_id: int) -> None:
        # A shuffle, as one task would otherwise hold the buffers of all partitions of the state.
        table.publish({"data": state.repartition(1)})

    return handle


def stream_crime_label_counts(
    spark: SparkSession,
    folder: str,
    crime_codes: DataFrame,
    store: str,
    max_files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the running rows per crime label up to date from the landing folder."""
    labelled = join_lookup(
        incident_stream(spark, folder, max_files_per_batch).select("crime_id"),
        crime_codes, "crime_id", "crime_id", "crime_desc",
    )
    counts = labelled.groupBy("crime_desc").agg(F.count(F.lit(1)).alias("rows"))
    publish = _publish_state(spark, f"{store}/totals")
    return run_until_caught_up(counts, publish, f"{store}/checkpoint", "complete", every=every)


def current_top_crime_types(spark: SparkSession, store: str, k: int = 10) -> DataFrame:
    """The k most frequent crime labels from the stored running counts (null label counts 0)."""
    counts = SnapshotTable(spark, f"{store}/totals").read()
    if counts is None:
        return spark.createDataFrame([], "Top10Crimes string, NumberOfCrimes bigint")
    ranked = counts.select(
        F.col("crime_desc").alias("Top10Crimes"),
        F.when(F.col("crime_desc").isNotNull(), F.col("rows")).otherwise(F.lit(0)).cast("long")
        .alias("NumberOfCrimes"),
    )
    return top_k(ranked, k, [F.desc("NumberOfCrimes"), F.asc_nulls_first("Top10Crimes")])


def stream_monthly_counts(
    spark: SparkSession,
    folder: str,
    store: str,
    max_files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Keep running case totals per (Year, Month) of occurrence up to date."""
    stream = incident_stream(spark, folder, max_files_per_batch)
    totals = stream.groupBy(
        year_of("date_occured").alias("Year"), month_of("date_occured").alias("Month")
    ).agg(F.count(month_of("date_occured")).alias("CrimesPerMonth"))
    publish = _publish_state(spark, f"{store}/totals")
    return run_until_caught_up(totals, publish, f"{store}/checkpoint", "complete", every=every)


def current_monthly_counts(spark: SparkSession, store: str) -> DataFrame:
    totals = SnapshotTable(spark, f"{store}/totals").read()
    if totals is None:
        return spark.createDataFrame([], "Year int, Month int, CrimesPerMonth bigint")
    return totals.orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))


def is_late(allowed_days: int) -> F.Column:
    """Filed more than ``allowed_days`` after 00:00 UTC of the occurrence day, or no date."""
    # In microseconds since the epoch, so that clock changes do not move the limit.
    deadline = (F.unix_date("date_occured").cast("long") + allowed_days) * 86_400_000_000
    return F.col("date_occured").isNull() | (F.unix_micros("reported_at") > deadline)


def stream_late_row_split(
    spark: SparkSession,
    folder: str,
    store: str,
    allowed_days: int = 30,
    max_files_per_batch: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Count on-time records per area and day; write late records to a side table."""
    stream = incident_stream(spark, folder, max_files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("__late", is_late(allowed_days)).persist()
        write_batch_partition(batch.where("__late").drop("__late"), f"{store}/late", batch_id)
        counts = batch.where(~F.col("__late")).groupBy("area_id", F.col("date_occured").alias("day")).agg(
            F.count(F.lit(1)).alias("cases")
        )
        write_batch_partition(counts, f"{store}/counts", batch_id)
        batch.unpersist()

    return run_until_caught_up(stream, handle, f"{store}/checkpoint", every=every)


def current_on_time_counts(spark: SparkSession, store: str) -> DataFrame:
    parts = spark.read.parquet(f"{store}/counts")
    return parts.groupBy("area_id", "day").agg(F.sum("cases").cast("long").alias("cases"))


def late_rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/late").drop(BATCH)


def stream_spike_alerts(
    spark: SparkSession,
    folder: str,
    store: str,
    max_files_per_batch: int = 1,
    every: str | None = None,
    **rule,
) -> StreamingQuery:
    """Keep the area-day spike alerts current as records are filed.

    Each micro-batch adds its daily counts (its own partition, so a replay
    replaces it); the alerts are then recomputed from all daily counts --
    one row per area and day, a bounded table -- and published, so a record
    filed late still raises or clears the alert of its day.
    """
    stream = incident_stream(spark, folder, max_files_per_batch)
    alerts = SnapshotTable(spark, f"{store}/alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = batch.where(F.col("area_id").isNotNull() & F.col("date_occured").isNotNull()).groupBy(
            "area_id", "date_occured"
        ).agg(F.count(F.lit(1)).alias("cases"))
        write_batch_partition(daily, f"{store}/daily", batch_id)
        totals = spark.read.parquet(f"{store}/daily").groupBy("area_id", F.col("date_occured").alias("day")).agg(
            F.sum("cases").alias("cases")
        )
        alerts.publish({"data": spike_alerts_from_daily(totals, **rule).coalesce(1)})

    return run_until_caught_up(stream, handle, f"{store}/checkpoint", every=every)


def current_spike_alerts(spark: SparkSession, store: str) -> DataFrame:
    alerts = SnapshotTable(spark, f"{store}/alerts").read()
    if alerts is None:
        return spark.createDataFrame([], "area_id bigint, day date, cases bigint, trailing_mean double")
    return alerts
