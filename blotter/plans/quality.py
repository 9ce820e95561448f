"""Data-quality audits of the case table, the lookups and the status change feed.

Audits that span several columns unpivot them into (column, value) rows and
count distinct values with partial aggregation, so each column costs one
combined pass, not one job per column. Fixed-size result sets (one row per
issue or class) are built from a single conditional aggregate and then
unpivoted, so every issue appears even with a count of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import utc_date
from blotter.functions.text import has_padding, normalized_label
from blotter.operators.percentiles import nearest_rank_percentiles, value_counts
from blotter.schema import FACT_KEYS, LOOKUPS
from blotter.sources.tables import Tables


def _unpivot_as_text(df: DataFrame, columns: list[str], name_col: str) -> DataFrame:
    # Instants are told apart by number: their local time repeats when clocks go back.
    instants = {f.name for f in df.schema if f.dataType.typeName() == "timestamp"}
    values = {c: F.unix_micros(c) if c in instants else F.col(c) for c in columns}
    text = df.select(*[v.cast("string").alias(c) for c, v in values.items()])
    return text.unpivot([], columns, name_col, "value")


def _fixed_rows(counts: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with one column per name into one row per name."""
    return counts.unpivot([], names, name_col, value_col).select(
        name_col, F.col(value_col).cast("long").alias(value_col)
    )


def orphan_key_report(incidents: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per fact code column: null rows, rows matching the lookup, orphan rows and values."""
    fact_cols = list(FACT_KEYS.values())
    per_value = (
        _unpivot_as_text(incidents, fact_cols, "fact_column")
        .groupBy("fact_column", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    keys = None
    for table, fact_col in FACT_KEYS.items():
        key_col = LOOKUPS[table][0]
        part = lookups[table].select(
            F.lit(fact_col).alias("__col"), F.col(key_col).cast("string").alias("__key")
        )
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.distinct()
    joined = per_value.join(
        keys,
        (per_value["fact_column"] == keys["__col"]) & (per_value["value"] == keys["__key"]),
        "left",
    )
    is_null = F.col("value").isNull()
    matched = F.col("__key").isNotNull()
    orphan = ~is_null & ~matched
    return joined.groupBy("fact_column").agg(
        F.sum(F.when(is_null, F.col("c")).otherwise(0)).cast("long").alias("null_rows"),
        F.sum(F.when(matched, F.col("c")).otherwise(0)).cast("long").alias("matched_rows"),
        F.sum(F.when(orphan, F.col("c")).otherwise(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_values"),
    )


def column_null_profile(incidents: DataFrame) -> DataFrame:
    """Per column: rows, null rows and distinct non-null values."""
    per_value = (
        _unpivot_as_text(incidents, incidents.columns, "column_name")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return per_value.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).cast("long").alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )


def lookup_label_audit(lookups: dict[str, DataFrame]) -> DataFrame:
    """Lookup codes whose labels are null, shared, padded or near duplicates."""
    rows = None
    for table, (key, label) in LOOKUPS.items():
        part = lookups[table].select(
            F.lit(table).alias("lookup"), F.col(key).cast("string").alias("code"), F.col(label).alias("label")
        )
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("__norm", normalized_label("label"))
    same_label = Window.partitionBy("lookup", "label")
    same_norm = Window.partitionBy("lookup", "__norm")
    flagged = rows.select(
        "lookup", "code", "label",
        F.array_compact(F.array(
            F.when(F.col("label").isNull(), F.lit("null_label")),
            F.when(F.col("label").isNotNull() & (F.count("code").over(same_label) > 1), F.lit("shared_label")),
            F.when(has_padding("label"), F.lit("padded_label")),
            F.when(
                F.col("label").isNotNull() & (F.size(F.collect_set("label").over(same_norm)) > 1),
                F.lit("near_duplicate"),
            ),
        )).alias("problems"),
    )
    return flagged.select("lookup", "code", "label", F.explode("problems").alias("problem"))


def victim_field_outliers(incidents: DataFrame) -> DataFrame:
    """Victim ages outside 0-120 and sex codes other than F, M, X, with their row counts."""
    ages = (
        incidents.where((F.col("victim_age") < 0) | (F.col("victim_age") > 120))
        .groupBy(F.col("victim_age").cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("victim_age").alias("field"), "value", "rows")
    )
    sexes = (
        incidents.where(F.col("victim_sex").isNotNull() & ~F.col("victim_sex").isin("F", "M", "X"))
        .groupBy(F.col("victim_sex").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("victim_sex").alias("field"), "value", "rows")
    )
    return ages.unionByName(sexes)


def reporting_delay_profile(incidents: DataFrame) -> DataFrame:
    """Per area: median, 90th percentile and maximum days from occurrence to filing."""
    delays = incidents.where(F.col("date_occured").isNotNull()).select(
        "area_id", F.datediff(utc_date("reported_at"), F.col("date_occured")).alias("delay")
    )
    counts = value_counts(delays, ["area_id"], "delay")
    stats = nearest_rank_percentiles(
        counts, ["area_id"], "delay", {"median_days": "1/2", "p90_days": "9/10"},
        extra=[
            F.max("delay").alias("max_days"),
            F.sum(F.when(F.col("delay") < 0, F.col("c")).otherwise(0)).cast("long").alias("negative_delays"),
        ],
    )
    return stats.select(
        "area_id",
        F.col("n").alias("cases"),
        F.col("median_days").cast("int"),
        F.col("p90_days").cast("int"),
        F.col("max_days").cast("int"),
        "negative_delays",
    )


DATE_CLASSES = ["no_date", "reported_before_occurred", "reported_after_365_days", "ok"]


def date_sanity_report(incidents: DataFrame) -> DataFrame:
    """Rows per date plausibility class; all four classes present."""
    reported = utc_date("reported_at")
    occurred = F.col("date_occured")
    cls = (
        F.when(occurred.isNull(), "no_date")
        .when(reported < occurred, "reported_before_occurred")
        .when(F.datediff(reported, occurred) > 365, "reported_after_365_days")
        .otherwise("ok")
    )
    counts = incidents.select(cls.alias("c")).agg(
        *[F.count(F.when(F.col("c") == name, 1)).alias(name) for name in DATE_CLASSES]
    )
    return _fixed_rows(counts, DATE_CLASSES, "date_class", "rows")


def duplicate_case_report(incidents: DataFrame) -> DataFrame:
    """Case numbers filed more than once: rows, distinct versions, first and last filing."""
    per_version = incidents.groupBy(*incidents.columns).agg(F.count(F.lit(1)).alias("k"))
    return (
        per_version.groupBy("case_id")
        .agg(
            F.sum("k").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
        .where(F.col("rows") > 1)
    )


FEED_ISSUES = [
    "repeated", "unknown_case", "null_code", "unknown_code", "unclean_code",
    "before_report", "late_arrival", "conflict",
]


def clean_code(code) -> F.Column:
    """Status code as the feed means it: surrounding spaces trimmed, upper case."""
    return F.upper(F.trim(code))


def update_feed_audit(
    case_updates: DataFrame, incidents: DataFrame, case_statuses: DataFrame
) -> DataFrame:
    """Rows of the status change feed having each kind of defect (0 when none)."""
    distinct_rows = case_updates.groupBy(*case_updates.columns).agg(F.count(F.lit(1)).alias("k"))
    cases = incidents.groupBy("case_id").agg(F.min("reported_at").alias("__first_report"))
    statuses = case_statuses.select(F.col("status_id").alias("__status"))
    code = F.col("case_status_id")
    status_kind = F.col("update_kind") == "STATUS"
    # Distinct rows sharing (case_id, updated_at), counted with map-side combining.
    same_time = distinct_rows.groupBy("case_id", "updated_at").agg(F.count(F.lit(1)).alias("__same_time"))
    rows = (
        distinct_rows.join(cases, "case_id", "left")
        .join(statuses, clean_code(code) == F.col("__status"), "left")
        .join(same_time, ["case_id", "updated_at"])
    )
    flags = {
        "unknown_case": F.col("__first_report").isNull(),
        "null_code": status_kind & code.isNull(),
        "unknown_code": status_kind & code.isNotNull() & F.col("__status").isNull(),
        "unclean_code": code.isNotNull() & (code != clean_code(code)),
        "before_report": F.col("updated_at") < F.col("__first_report"),
        "late_arrival": F.col("received_at") > F.col("updated_at") + F.expr("INTERVAL 24 HOURS"),
        "conflict": F.col("__same_time") > 1,
    }
    counts = rows.agg(
        F.sum(F.col("k") - 1).alias("repeated"),
        *[F.count(F.when(flag, 1)).alias(name) for name, flag in flags.items()],
    )
    return _fixed_rows(counts, FEED_ISSUES, "issue", "rows").select(
        "issue", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


# Entry points over a folder of stored tables.

def run_orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_key_report(t.incidents, t.lookups())


def run_column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile(Tables(spark, tables_dir).incidents)


def run_lookup_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_label_audit(Tables(spark, tables_dir).lookups())


def run_victim_field_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return victim_field_outliers(Tables(spark, tables_dir).incidents)


def run_reporting_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_delay_profile(Tables(spark, tables_dir).incidents)


def run_date_sanity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_sanity_report(Tables(spark, tables_dir).incidents)


def run_duplicate_case_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_case_report(Tables(spark, tables_dir).incidents)


def run_update_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return update_feed_audit(t.case_updates, t.incidents, t.case_statuses)
