"""The regular load of case export files into the stored case table.

A case is current as of its last accepted line, in order of arrival, file name
and line number. What each file said about a case is kept in a ledger with one
row per case and file. Loading a file again replaces its ledger rows by equal
ones, so repeated loads change nothing, and since the case table is derived from
the ledger, files may come in any order and a load may stop at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import typed_export_columns
from blotter.operators.materialize import stored
from blotter.plans.intake import classify_lines
from blotter.schema import EXPORT_FIELDS
from blotter.sinks.keyed import BUCKET, DEFAULT_BUCKETS, KeyedTable
from blotter.sources.tables import Tables
from blotter.storage import fresh_dir

_DETAILS = [name for name in EXPORT_FIELDS.fieldNames() if name != "case_id"]


def _ledger_rows(accepted: DataFrame) -> DataFrame:
    """Per case and file: when the file arrived, its accepted lines of the case and the last of them."""
    return accepted.groupBy("case_id", "file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("line_no", *_DETAILS)).alias("last"),
    )


def _merge_ledger(rows: DataFrame) -> DataFrame:
    """One row per case and file, however often the file was loaded."""
    return rows.groupBy("case_id", "file_name", BUCKET).agg(
        F.min("received_at").alias("received_at"), F.max("lines").alias("lines"), F.max("last").alias("last")
    )


def _current_rows(ledger: DataFrame) -> DataFrame:
    """One row per case: its last accepted line, and how many lines it had in all files."""
    order = F.struct("received_at", "file_name", "last")
    cases = ledger.groupBy("case_id").agg(F.max(order).alias("at"), F.sum("lines").alias("deliveries"))
    return cases.select(
        "case_id", *[F.col(f"at.last.{c}").alias(c) for c in _DETAILS], "at.file_name", "at.last.line_no", "deliveries"
    )


class CaseExportStore:
    """The case table that export files are loaded into, with its ledger and its quarantine."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self._ledger = KeyedTable(spark, f"{path}/ledger", "case_id", buckets)
        self._cases = KeyedTable(spark, f"{path}/cases", "case_id", buckets)
        self._quarantine = KeyedTable(spark, f"{path}/quarantine", "file_name", buckets)

    def load(self, lines: DataFrame) -> None:
        """Take in the lines of whole files: (file_name, line_no, received_at, line).

        Defective lines go to the quarantine with their reason and change no
        case. Every accepted line replaces the whole row of its case, nulls
        included.
        """
        checked = stored(
            classify_lines(lines).select(
                "file_name", "line_no", "received_at", "reason",
                F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
                *typed_export_columns(F.col("f")),
            ),
            "checked_lines",
        )
        rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
        self._quarantine.merge(rejected, lambda rows: rows.distinct())
        self._ledger.merge(_ledger_rows(checked.where(F.col("reason").isNull())), _merge_ledger)
        self._cases.follow(self._ledger, _current_rows)

    def cases(self) -> DataFrame:
        """One current row per case number."""
        return self._cases.read()

    def quarantine(self) -> DataFrame:
        """Every rejected line with its reason."""
        return self._quarantine.read()


def run_load_case_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all received export files into a new store and return its case table."""
    store = CaseExportStore(spark, fresh_dir(spark, "case_exports"))
    store.load(Tables(spark, tables_dir).intake_lines)
    return store.cases()
