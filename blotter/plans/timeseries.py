"""Time series of case counts: dense calendars, rolling totals, changes, spikes, forecasts.

Every series is counted first (one row per area and day or month), so the
windows that follow run over at most one row per calendar step of a group,
never over fact rows. Dense calendars are generated per group with
``sequence`` + ``explode`` between the group's first and last step, which
keeps the generated rows proportional to the output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import day_number, month_number, utc_date, utc_instant, year_of
from blotter.operators.aggregates import join_lookup
from blotter.operators.materialize import checkpointed
from blotter.sources.tables import Tables


def _dated(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("area_id").isNotNull() & F.col("date_occured").isNotNull())


def daily_area_counts(incidents: DataFrame) -> DataFrame:
    """(area_id, day, cases) for days with rows."""
    return _dated(incidents).groupBy("area_id", F.col("date_occured").alias("day")).agg(
        F.count(F.lit(1)).alias("cases")
    )


def monthly_area_counts(incidents: DataFrame) -> DataFrame:
    """(area_id, m, cases) with m = year * 12 + month - 1, for months with rows."""
    return _dated(incidents).groupBy("area_id", month_number("date_occured").alias("m")).agg(
        F.count(F.lit(1)).alias("cases")
    )


def _span_per_group(counts: DataFrame, group: list[str], step: str, step_expr) -> DataFrame:
    """Every step between each group's first and last step, joined to its counts (0 if none)."""
    spans = counts.groupBy(*group).agg(F.min(step).alias("lo"), F.max(step).alias("hi"))
    spine = spans.select(*group, F.explode(step_expr(F.col("lo"), F.col("hi"))).alias(step))
    return spine.join(counts, [*group, step], "left").withColumn(
        "cases", F.coalesce(F.col("cases"), F.lit(0)).cast("long")
    )


def _days(lo: Column, hi: Column) -> Column:
    return F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))


def _months(lo: Column, hi: Column) -> Column:
    return F.sequence(lo, hi)


def _year_month(m: str) -> list[Column]:
    return [
        F.floor(F.col(m) / 12).cast("int").alias("Year"),
        (F.pmod(F.col(m), F.lit(12)) + 1).cast("int").alias("Month"),
    ]


def rolling_28_day_area_counts(incidents: DataFrame) -> DataFrame:
    """Per area and every day between its first and last case: cases and a trailing 28-day total."""
    dense = _span_per_group(daily_area_counts(incidents), ["area_id"], "day", _days)
    w = Window.partitionBy("area_id").orderBy(day_number("day")).rangeBetween(-27, 0)
    return dense.select("area_id", "day", "cases", F.sum("cases").over(w).cast("long").alias("cases_28d"))


def month_over_month_area_change(incidents: DataFrame) -> DataFrame:
    """Per area and every month in its span: cases, previous month's cases and percent change."""
    dense = _span_per_group(monthly_area_counts(incidents), ["area_id"], "m", _months)
    w = Window.partitionBy("area_id").orderBy("m")
    prev = F.coalesce(F.lag("cases").over(w), F.lit(0)).cast("long")
    out = dense.select("area_id", "m", "cases", prev.alias("prev_cases"))
    pct = F.when(F.col("prev_cases") != 0, F.lit(100.0) * (F.col("cases") - F.col("prev_cases")) / F.col("prev_cases"))
    return out.select("area_id", *_year_month("m"), "cases", "prev_cases", pct.alias("pct_change"))


def monthly_counts_filled(incidents: DataFrame) -> DataFrame:
    """Cases for every calendar month from the first to the last month of occurrence."""
    counts = (
        incidents.where(F.col("date_occured").isNotNull())
        .groupBy(month_number("date_occured").alias("m"))
        .agg(F.count(F.lit(1)).alias("cases"))
        .withColumn("__all", F.lit(0))
    )
    dense = _span_per_group(counts, ["__all"], "m", _months)
    return dense.select(*_year_month("m"), "cases").orderBy("Year", "Month")


def crime_type_yearly_change(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Per crime label and every year from the first to the last: cases, previous year, change."""
    keyed = (
        incidents.where(F.col("date_occured").isNotNull())
        .groupBy("crime_id", year_of("date_occured").alias("Year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    labelled = join_lookup(keyed, crime_codes, "crime_id", "crime_id", "crime_desc")
    counts = labelled.groupBy(F.col("crime_desc").alias("Crime"), "Year").agg(F.sum("n").alias("cases"))
    # The year range is global; the windows run over the aggregated (label, year) rows.
    everything = Window.partitionBy()
    labels = counts.select(
        "Crime", F.min("Year").over(everything).alias("lo"), F.max("Year").over(everything).alias("hi")
    ).distinct()
    spine = labels.select("Crime", F.explode(F.sequence("lo", "hi")).alias("Year"))
    joined = spine.join(
        counts.withColumnRenamed("Crime", "__crime").withColumnRenamed("Year", "__year"),
        spine["Crime"].eqNullSafe(F.col("__crime")) & (spine["Year"] == F.col("__year")),
        "left",
    )
    dense = joined.select("Crime", "Year", F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))
    w = Window.partitionBy("Crime").orderBy("Year")
    prev = F.coalesce(F.lag("cases").over(w), F.lit(0)).cast("long")
    return dense.select("Crime", "Year", "cases", prev.alias("prev_cases")).withColumn(
        "change", F.col("cases") - F.col("prev_cases")
    )


def spike_alerts_from_daily(
    daily: DataFrame, min_cases: int = 10, factor: float = 3.0, lookback_days: int = 28
) -> DataFrame:
    """Spike rule over (area_id, day, cases) rows with one row per area and day with cases."""
    daily = daily.withColumn("__d", day_number("day"))
    by_area = Window.partitionBy("area_id")
    trailing = Window.partitionBy("area_id").orderBy("__d").rangeBetween(-lookback_days, -1)
    scored = daily.select(
        "area_id", "day", F.col("cases").cast("long").alias("cases"), "__d",
        (F.coalesce(F.sum("cases").over(trailing), F.lit(0)) / F.lit(float(lookback_days))).alias("trailing_mean"),
        F.min("__d").over(by_area).alias("__first"),
    )
    return scored.where(
        (F.col("__d") - F.col("__first") >= lookback_days)
        & (F.col("cases") >= min_cases)
        & (F.col("cases") >= F.lit(factor) * F.col("trailing_mean"))
    ).select("area_id", "day", "cases", "trailing_mean")


def area_day_spike_alerts(
    incidents: DataFrame, min_cases: int = 10, factor: float = 3.0, lookback_days: int = 28
) -> DataFrame:
    """Area-days with at least ``min_cases`` and ``factor`` times the trailing daily mean.

    The trailing mean covers the ``lookback_days`` days before, days without
    rows counting 0, so a range window over the sparse daily counts suffices;
    only days a full lookback after the area's first day are considered.
    """
    return spike_alerts_from_daily(daily_area_counts(incidents), min_cases, factor, lookback_days)


def monthly_count_forecast(
    incidents: DataFrame, areas: DataFrame, horizon: int = 6, half_life: float = 3.0
) -> DataFrame:
    """Forecast each area's monthly cases for the ``horizon`` months after the data ends.

    All areas share one calendar from the first to the last month of the data,
    and months without cases count 0. An area's level is its mean monthly count
    with a weight that halves every ``half_life`` months into the past, so an
    area that fell silent is forecast near 0. The level is multiplied by a
    month-of-year factor (mean of that calendar month over the overall mean).
    """
    monthly = checkpointed(monthly_area_counts(incidents).select("area_id", "m", "cases"))
    first, last = monthly.agg(F.min("m"), F.max("m")).first()
    if last is None:
        return incidents.sparkSession.createDataFrame(
            [], "area_id bigint, Area string, Year int, Month int, horizon int, forecast_cases double, "
                "trend_cases double, seasonal_factor double")
    calendar = monthly.select("area_id").distinct().select(
        "area_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m")
    )
    known = monthly.select(F.col("area_id").alias("__area"), F.col("m").alias("__m"), "cases")
    dense = calendar.join(
        known, calendar["area_id"].eqNullSafe(known["__area"]) & (calendar["m"] == known["__m"]), "left"
    ).select("area_id", "m", F.coalesce("cases", F.lit(0)).alias("cases"), F.pmod("m", F.lit(12)).alias("moy"))
    weight = F.pow(F.lit(0.5), (F.lit(last) - F.col("m")) / half_life)
    level = dense.groupBy("area_id").agg(
        (F.sum(F.col("cases") * weight) / F.sum(weight)).alias("level"), F.avg("cases").alias("mean")
    )
    season = dense.groupBy(F.col("area_id").alias("__area"), F.col("moy").alias("__moy")).agg(
        F.avg("cases").alias("moy_mean")
    )
    future = level.select(
        "area_id", "level", "mean", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("m", F.lit(last) + F.col("horizon"))
    scored = future.join(
        season, future["area_id"].eqNullSafe(season["__area"]) & (F.pmod(future["m"], F.lit(12)) == season["__moy"]), "left"
    )
    factor = F.when(F.col("mean") > 0, F.coalesce(F.col("moy_mean"), F.col("mean")) / F.col("mean")).otherwise(1.0)
    labelled = join_lookup(scored, areas, "area_id", "area_id", "Area")
    return labelled.select(
        "area_id", "Area", *_year_month("m"), F.col("horizon").cast("int"),
        (F.col("level") * factor).alias("forecast_cases"),
        F.col("level").alias("trend_cases"),
        factor.alias("seasonal_factor"),
    )


def late_filing_nowcast(incidents: DataFrame, cutoff: datetime) -> DataFrame:
    """Monthly case counts as filed before ``cutoff``, and as expected once all reports are in.

    ``cutoff`` is the start of a month (UTC). Cases are counted once by month
    of occurrence and filing lag in months; everything after that works on this
    small triangle. The development factor of a lag is the growth that months
    old enough to show it had from the lag before, and a month's expected count
    is its filed count times the factors of all lags still to come. Months
    without cases are present, from the first month of filing on.
    """
    last = cutoff.year * 12 + cutoff.month - 2  # the month before the cutoff
    filed = incidents.where((F.col("reported_at") < utc_instant(cutoff)) & F.col("date_occured").isNotNull())
    month, reported = month_number("date_occured"), month_number(utc_date("reported_at"))
    cells = filed.groupBy(month.alias("m"), F.greatest(reported - month, F.lit(0)).alias("lag")).agg(
        F.count(F.lit(1)).alias("n"), F.min(reported).alias("first_filed")
    )
    cells = checkpointed(cells)
    months = cells.agg(F.min("first_filed").alias("a")).where("a is not null").select(
        F.explode(F.sequence("a", F.lit(last))).alias("month")
    )
    triangle = months.join(cells, F.col("m") == F.col("month"), "left").withColumn("age", last - F.col("month"))
    # A cell counts in C(m, j) for lags j from its own to the month's age: an entry and an exit.
    steps = F.array(
        F.struct(F.col("lag").alias("j"), F.col("n").alias("reached"), F.lit(0).cast("long").alias("before")),
        F.struct((F.col("lag") + 1).alias("j"), F.lit(0).cast("long").alias("reached"), F.col("n").alias("before")),
        F.struct((F.col("age") + 1).alias("j"), (-F.col("n")).alias("reached"), (-F.col("n")).alias("before")),
    )
    sums = triangle.where("n is not null").select(F.explode(steps).alias("s")).select("s.*")
    # Every lag up to the greatest age, also those that no case had.
    lags = months.select((last - F.col("month")).alias("j"), F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("before"))
    sums = sums.unionByName(lags).groupBy("j").agg(F.sum("reached").alias("reached"), F.sum("before").alias("before"))
    running = Window.orderBy("j")
    sums = sums.select("j", F.sum("reached").over(running).alias("reached"), F.sum("before").over(running).alias("before"))
    factor = F.when((F.col("j") > 0) & (F.col("before") > 0), F.col("reached") / F.col("before")).otherwise(1.0)
    counts = triangle.groupBy("month", "age").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("filed"))
    to_come = Window.orderBy(F.desc("j")).rowsBetween(Window.unboundedPreceding, -1)
    growth = sums.join(months, F.col("j") == last - F.col("month"), "left_semi").select(
        "j", F.coalesce(F.product(factor).over(to_come), F.lit(1.0)).alias("growth")
    )
    return counts.join(growth, F.col("age") == F.col("j")).select(
        F.floor(F.col("month") / 12).cast("int").alias("Year"),
        (F.col("month") % 12 + 1).cast("int").alias("Month"),
        "filed",
        (F.col("filed") * F.col("growth")).alias("expected"),
    )


# Entry points over a folder of stored tables.

def run_rolling_28_day_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_28_day_area_counts(Tables(spark, tables_dir).incidents)


def run_month_over_month_area_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_over_month_area_change(Tables(spark, tables_dir).incidents)


def run_monthly_counts_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_counts_filled(Tables(spark, tables_dir).incidents)


def run_crime_type_yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crime_type_yearly_change(t.incidents, t.crime_codes)


def run_area_day_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_day_spike_alerts(Tables(spark, tables_dir).incidents)


def run_monthly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_count_forecast(t.incidents, t.areas)


NOWCAST_CUTOFF = datetime(2024, 7, 1)


def run_late_filing_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_filing_nowcast(Tables(spark, tables_dir).incidents, NOWCAST_CUTOFF)
