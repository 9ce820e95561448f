"""Reviews of the case table over time: caseload, corrections, clean publication, late updates.

None of them compares cases with each other or with every month. The caseload
adds up entries and exits of statuses, the correction log looks only at cases
with several versions, and the effect of late updates comes from two states that
one aggregation keeps side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import month_number, utc_date
from blotter.functions.text import trimmed
from blotter.operators.materialize import stored
from blotter.operators.neighbours import with_neighbour
from blotter.plans.cases import (
    VOID_PRIORITY,
    apply_case_updates,
    case_status_history,
    clean_updates,
    latest_case_versions,
    update_decides,
)
from blotter.schema import FACT_KEYS, INCIDENTS, LOOKUPS
from blotter.sinks.snapshots import SnapshotTable
from blotter.sources.tables import Tables
from blotter.storage import fresh_dir

# --- Caseload at the end of each month -------------------------------------


def month_end_caseload(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Cases per area and status at the end of every month (00:00 UTC of the next one).

    A period counts from the month it began in until the month before it ended
    in, so each one is an entry and an exit; running sums over the months give
    the stock. Periods within one month cancel out, and a case counts at most
    once a month. Months reach from the first period's start to the last change.
    """
    entry = month_number(utc_date("valid_from")).alias("month")
    leave = month_number(utc_date("valid_to")).alias("month")
    moves = history.select("case_id", "case_status_id", entry, F.lit(1).alias("change")).unionByName(
        history.where(F.col("valid_to").isNotNull()).select("case_id", "case_status_id", leave, F.lit(-1).alias("change"))
    )
    # One row per case, status and month before the join: a very active case shrinks first.
    moves = moves.groupBy("case_id", "case_status_id", "month").agg(F.sum("change").alias("change"))
    last = moves.agg(F.max("month").alias("last_month"))
    per_area = (
        moves.where("change != 0")
        .join(latest.select("case_id", "area_id"), "case_id")
        .groupBy("area_id", "case_status_id", "month")
        .agg(F.sum("change").alias("change"))
    )
    # At most one row per area, status and month from here on.
    by_month = Window.partitionBy("area_id", "case_status_id").orderBy("month")
    stock = per_area.select(
        "area_id", "case_status_id", "month",
        F.sum("change").over(by_month).alias("cases"),
        F.lead("month").over(by_month).alias("next_month"),
    ).where("cases > 0")
    until = F.coalesce(F.col("next_month") - 1, F.col("last_month"))
    months = stock.crossJoin(F.broadcast(last)).withColumn("month", F.explode(F.sequence("month", until)))
    return months.select(
        F.floor(F.col("month") / 12).cast("int").alias("Year"),
        (F.col("month") % 12 + 1).cast("int").alias("Month"),
        "area_id", "case_status_id", F.col("cases").cast("long").alias("cases"),
    )


# --- Corrections ------------------------------------------------------------

_CORRECTABLE = [c for c in INCIDENTS.fieldNames() if c not in ("case_id", "reported_at")]


def case_correction_log(incidents: DataFrame) -> DataFrame:
    """Every field that a later version of a case changed, with its old and new value as text.

    Versions of a case are its rows with different ``reported_at``, each
    compared with the one just before it. Null equals null, text is compared
    exactly, and changes that are taken back later are listed as well.
    """
    span = incidents.groupBy("case_id").agg(F.min("reported_at").alias("a"), F.max("reported_at").alias("b"))
    corrected = span.where("a < b").select("case_id")
    versions = stored(incidents.join(corrected, "case_id", "left_semi").distinct(), "corrected_cases")
    pairs = with_neighbour(versions, "case_id", "reported_at", F.struct(*_CORRECTABLE), "before")
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.struct(
            F.lit(c).alias("field"),
            F.col(f"before.{c}").cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value"),
        ))
        for c in _CORRECTABLE
    ])
    listed = pairs.where("before is not null").select(
        "case_id", "reported_at", F.explode(F.array_compact(changes)).alias("change")
    )
    return listed.select("case_id", "reported_at", "change.*")


# --- The clean case table -----------------------------------------------------

SEX_CODES = ("F", "M", "X")
MAX_AGE = 120
_LABELS = {
    "areas": "Area", "crime_codes": "Crime", "premises": "Premise",
    "weapons": "Weapon", "descents": "Descent", "case_statuses": "CaseStatus",
}
_TEXT_CODES = ("victim_sex", "victim_descent_id", "case_status_id")
CLEAN_COLUMNS = [
    "case_id", "date_occured", "reported_at", "status_since", "area_id", "Area", "crime_id", "Crime", "premis_id",
    "Premise", "Weapon_used_id", "Weapon", "victim_age", "victim_sex", "victim_descent_id", "Descent",
    "case_status_id", "CaseStatus", "discarded",
]


def repaired_cases(cases: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Cases with repaired codes, their labels, and ``discards``: each value that was dropped.

    Text codes are trimmed and upper-cased. Then codes missing from their
    lookup, unknown sex codes and impossible ages become null. ``discards`` lists
    the column and the recorded value of each.
    """
    recorded = {c: F.col(c) for c in [*FACT_KEYS.values(), "victim_sex", "victim_age"]}
    rows = cases.withColumn("recorded", F.struct(*[v.cast("string").alias(c) for c, v in recorded.items()]))
    rows = rows.withColumns({c: F.upper(trimmed(c)) for c in _TEXT_CODES})
    valid = {
        "victim_sex": F.col("victim_sex").isin(*SEX_CODES),
        "victim_age": F.col("victim_age").between(0, MAX_AGE),
    }
    for table, code in FACT_KEYS.items():
        key, label = LOOKUPS[table]
        known = f"known_{code}"
        lookup = lookups[table].select(
            F.col(key).alias(known), trimmed(label).alias(_LABELS[table])
        )
        rows = rows.join(lookup, F.col(code) == F.col(known), "left")
        valid[code] = F.col(known).isNotNull()
    dropped = F.array_compact(F.array(*[
        F.when(F.col(f"recorded.{c}").isNotNull() & ~ok, F.struct(
            F.lit(c).alias("column_name"), F.col(f"recorded.{c}").alias("value")
        ))
        for c, ok in valid.items()
    ]))
    # Judge every value before any is replaced.
    rows = rows.withColumn("discards", dropped)
    return rows.withColumns({c: F.when(ok, F.col(c)) for c, ok in valid.items()} | {"discarded": F.size("discards")})


class CleanCases:
    """The published clean case table with its log of discarded values, replaced together."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)

    def publish(self, cases: DataFrame, lookups: dict[str, DataFrame]) -> None:
        """``cases`` has one row per live case and is read twice, the second time its codes only."""
        repaired = repaired_cases(cases, lookups)
        log = repaired.select("case_id", F.explode("discards").alias("d")).select("case_id", "d.*")
        self._table.publish({"cases": repaired.select(*CLEAN_COLUMNS), "discarded_values": log})

    def cases(self) -> DataFrame:
        """One clean row per live case; ``discarded`` counts its rows in the log."""
        return self._table.read("cases")

    def discarded_values(self) -> DataFrame:
        """(case_id, column_name, value) of every value that was dropped."""
        return self._table.read("discarded_values")


# --- Effect of late updates ---------------------------------------------------

LATE_MICROS = 24 * 3_600_000_000


def late_update_impact(incidents: DataFrame, case_updates: DataFrame, late_micros: int = LATE_MICROS) -> DataFrame:
    """Per area: all cases, and those whose current status depends on updates that arrived late.

    An update is late if it was received more than ``late_micros`` after it
    took effect. A void on only one side counts as a change.
    """
    version = F.struct("reported_at", "area_id", "case_status_id")
    on_time = F.unix_micros("received_at") - F.unix_micros("t") <= late_micros
    updates = clean_updates(case_updates).select("case_id", F.struct("t", "prio", "code").alias("upd"), on_time.alias("on_time"))
    rows = incidents.select("case_id", version.alias("ver")).unionByName(updates, allowMissingColumns=True)
    cases = rows.groupBy("case_id").agg(
        F.max("ver").alias("ver"), F.max("upd").alias("upd"), F.max(F.when(F.col("on_time"), F.col("upd"))).alias("upd_on_time")
    ).where("ver is not null")

    def current(update: str) -> Column:
        """The case's status in a struct, or null if it is void."""
        upd, decides = F.col(update), update_decides(F.col("ver"), F.col(update))
        status = F.when(decides, upd["code"]).otherwise(F.col("ver.case_status_id"))
        return F.when(~(decides & (upd["prio"] == VOID_PRIORITY)), F.struct(status.alias("status")))

    changed = ~current("upd").eqNullSafe(current("upd_on_time"))
    return cases.groupBy("ver.area_id").agg(
        F.count(F.lit(1)).alias("cases"), F.count(F.when(changed, 1)).alias("changed_cases")
    )


# Entry points over a folder of stored tables.

def run_month_end_caseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return month_end_caseload(case_status_history(t.incidents, t.case_updates), latest_case_versions(t.incidents))


def run_case_correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_correction_log(Tables(spark, tables_dir).incidents)


def run_clean_case_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    clean = CleanCases(spark, fresh_dir(spark, "clean_cases"))
    clean.publish(stored(apply_case_updates(t.incidents, t.case_updates), "live_cases"), t.lookups())
    return clean.cases()


def run_late_update_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return late_update_impact(t.incidents, t.case_updates)
