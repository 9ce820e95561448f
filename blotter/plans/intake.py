"""Raw case export files: typed parsing, validation with quarantine, file summaries.

The input is one row per physical line: (file_name, line_no, received_at,
line). ``sources.exports.read_export_folder`` produces that shape from a
folder of files; the stored ``intake_lines`` table already has it. Line 1 of
each file is its header and blank lines carry nothing; every other line is a
data line. Parsing is lenient (bad fields become null); validation names the
first defect of each rejected line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import (
    BYTE_ORDER_MARK,
    defective_value,
    parse_int32,
    split_fields,
    strip_byte_order_mark,
    strip_carriage_return,
    typed_export_columns,
)
from blotter.operators.materialize import stored
from blotter.schema import EXPORT_FIELDS
from blotter.sources.tables import Tables
from blotter.storage import fresh_dir

REJECT_REASONS = ["header", "field_count", "bad_case_id", "bad_value"]


def with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without its trailing carriage return."""
    return lines.withColumn("text", strip_carriage_return(F.col("line")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield a case row: not line 1 of a file and not blank."""
    return with_text(lines).where((F.col("line_no") != 1) & (F.col("text") != ""))


def parse_intake_files(lines: DataFrame) -> DataFrame:
    """One typed case row per data line, fields bound by position."""
    rows = data_lines(lines).select("file_name", "line_no", split_fields(F.col("text")).alias("f"))
    return rows.select("file_name", "line_no", *typed_export_columns(F.col("f")))


def _headers(lines: DataFrame) -> DataFrame:
    """Each file's header text (line 1 without byte order mark or carriage return)."""
    return with_text(lines).where(F.col("line_no") == 1).select(
        F.col("file_name").alias("__file"),
        strip_byte_order_mark(F.col("text")).alias("__header"),
        F.col("line").startswith(BYTE_ORDER_MARK).alias("__bom"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``reason``: the first defect, or null for an accepted line."""
    rows = data_lines(lines).withColumn("f", split_fields(F.col("text")))
    # Stored first: the planner then knows how small it is and need not shuffle the lines.
    headers = stored(_headers(lines).select("__file", "__header"), "file_headers")
    joined = rows.join(headers, rows["file_name"] == headers["__file"], "left")
    case_field = F.get(F.col("f"), 0)
    reason = (
        F.when(F.col("text") == F.col("__header"), "header")
        .when(F.size("f") != len(EXPORT_FIELDS.fields), "field_count")
        .when((case_field == "") | parse_int32(case_field).isNull(), "bad_case_id")
        .when(defective_value(F.col("f")), "bad_value")
    )
    return joined.withColumn("reason", reason).drop("__file", "__header")


def quarantine_bad_intake_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with their reason)."""
    classified = classify_lines(lines)
    accepted = classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *typed_export_columns(F.col("f"))
    )
    rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return accepted, rejected


def write_quarantine(
    lines: DataFrame, case_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows to the case table and rejected lines to the quarantine table.

    ``mode`` is the writer mode for both tables ("append" adds a new batch).
    """
    accepted, rejected = quarantine_bad_intake_lines(lines)
    accepted.write.mode(mode).parquet(case_path)
    rejected.write.mode(mode).parquet(quarantine_path)
    spark = lines.sparkSession
    return spark.read.parquet(case_path), spark.read.parquet(quarantine_path)


def intake_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, lines, blank, rejected and accepted lines, byte order mark."""
    text = with_text(lines)
    totals = text.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when((F.col("line_no") != 1) & (F.col("text") == ""), 1)).alias("blank"),
    )
    verdicts = classify_lines(lines).groupBy(F.col("file_name").alias("__file")).agg(
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
    )
    boms = _headers(lines).select("__file", "__bom")
    out = totals.join(verdicts, totals["file_name"] == verdicts["__file"], "left").drop("__file")
    out = out.join(boms, out["file_name"] == boms["__file"], "left").drop("__file")
    return out.select(
        "file_name", "received_at", "lines", "blank",
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("__bom", F.lit(False)).alias("bom"),
    )


def intake_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data line texts delivered at least twice, with copies and distinct files."""
    per_file = data_lines(lines).groupBy("text", "file_name").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_file.groupBy(F.col("text").alias("line"))
        .agg(F.sum("k").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
    )


# Entry points over a folder of stored tables.

def run_parse_intake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_intake_files(Tables(spark, tables_dir).intake_lines)


def run_quarantine_bad_intake_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "intake_quarantine")
    _, rejected = write_quarantine(
        Tables(spark, tables_dir).intake_lines, f"{root}/cases", f"{root}/quarantine"
    )
    return rejected


def run_intake_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake_file_summary(Tables(spark, tables_dir).intake_lines)


def run_intake_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake_duplicate_lines(Tables(spark, tables_dir).intake_lines)
