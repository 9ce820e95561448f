"""Case lifecycle: current versions, status change merges, status history, backlog.

Design for scale:

* The latest version of each case is a ``max`` over a struct that leads with
  ``reported_at``: a declarative aggregate with map-side combining, so a case
  filed many times is reduced before the shuffle (a window sort would pull
  every version of a hot case into one task).
* The change feed is merged by the same kind of aggregate. One row per case
  holds its latest version and its deciding update; merging a batch is a
  ``max`` of old and new state, which makes re-applying a batch a no-op and
  makes arrival order irrelevant.
* Persisted tables are bucketed by case_id (``sinks.keyed``); a batch
  rewrites only the buckets it touches.
* Status history is built from one event per case and instant with windows per
  case and day, so that a very active case is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import month_of, utc_date, utc_instant, year_of
from blotter.operators import materialize
from blotter.operators.aggregates import join_lookup
from blotter.operators.materialize import spread, stored
from blotter.operators.neighbours import DAY_MICROS, with_neighbour
from blotter.operators.percentiles import nearest_rank_percentiles, value_counts
from blotter.plans.quality import clean_code
from blotter.plans.reports import case_status_per_crime, crimes_per_month
from blotter.schema import ARREST_CODES, INCIDENTS, OPEN_CODE
from blotter.sinks.keyed import BUCKET, DEFAULT_BUCKETS, KeyedTable
from blotter.sinks.snapshots import SnapshotTable
from blotter.sources.tables import Tables
from blotter.storage import fresh_dir

CASE_COLUMNS = INCIDENTS.fieldNames()
_PAYLOAD = [c for c in CASE_COLUMNS if c not in ("case_id", "reported_at")]

# Event priority at equal times: a filed version, then STATUS updates, then VOID.
FILED_PRIORITY, VERSION_PRIORITY, STATUS_PRIORITY, VOID_PRIORITY = -1, 0, 1, 2


def _version_struct() -> Column:
    return F.struct(F.col("reported_at"), *[F.col(c) for c in _PAYLOAD])


def _unpack_version(v: str) -> list[Column]:
    return [F.col(f"{v}.{c}").alias(c) for c in CASE_COLUMNS if c != "case_id"]


def _spread_versions(incidents: DataFrame) -> DataFrame:
    """A large case table dealt over enough tasks; a ``max`` of versions sorts all rows that a task reads."""
    rows = incidents.count()
    return spread(incidents, rows, "case_id", "reported_at") if rows > materialize.ROWS_PER_TASK else incidents


def latest_case_versions(incidents: DataFrame) -> DataFrame:
    """One row per case: the version with the greatest reported_at, columns unchanged."""
    latest = _spread_versions(incidents).groupBy("case_id").agg(F.max(_version_struct()).alias("v"))
    return latest.select("case_id", *_unpack_version("v")).select(*CASE_COLUMNS)


def write_latest_case_versions(incidents: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Write the deduplicated case table bucketed by case_id and return it as read back."""
    table = KeyedTable(incidents.sparkSession, path, "case_id", buckets)
    table.replace_buckets(latest_case_versions(incidents))
    return table.read().select(*CASE_COLUMNS)


def clean_updates(case_updates: DataFrame) -> DataFrame:
    """Feed rows as events: codes trimmed and upper-cased, STATUS rows without a code dropped."""
    kind = F.col("update_kind")
    code = clean_code(F.col("case_status_id"))
    return case_updates.select(
        "case_id",
        F.col("updated_at").alias("t"),
        F.when(kind == "VOID", F.lit(VOID_PRIORITY)).otherwise(F.lit(STATUS_PRIORITY)).alias("prio"),
        F.when(kind == "VOID", F.lit(None).cast("string")).otherwise(code).alias("code"),
        kind.alias("kind"),
        "received_at",
    ).where((F.col("kind") == "VOID") | F.col("code").isNotNull())


def _update_struct() -> Column:
    return F.struct("t", "prio", "code")


def case_state_rows(incidents: DataFrame | None, case_updates: DataFrame | None) -> DataFrame:
    """Rows (case_id, ver, upd) ready to be reduced by :func:`reduce_case_state`."""
    ver_type = "struct<reported_at:timestamp,date_occured:date,area_id:bigint,crime_id:bigint," \
        "victim_age:int,victim_sex:string,victim_descent_id:string,premis_id:bigint," \
        "Weapon_used_id:bigint,case_status_id:string>"
    upd_type = "struct<t:timestamp,prio:int,code:string>"
    parts = []
    if incidents is not None:
        parts.append(incidents.select(
            "case_id", _version_struct().alias("ver"), F.lit(None).cast(upd_type).alias("upd")
        ))
    if case_updates is not None:
        parts.append(clean_updates(case_updates).select(
            "case_id", F.lit(None).cast(ver_type).alias("ver"), _update_struct().alias("upd")
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def reduce_case_state(rows: DataFrame) -> DataFrame:
    """Per case: its latest version and its deciding update (max is idempotent)."""
    keys = ["case_id"] + ([BUCKET] if BUCKET in rows.columns else [])
    return rows.groupBy(*keys).agg(F.max("ver").alias("ver"), F.max("upd").alias("upd"))


def update_decides(ver: Column, upd: Column) -> Column:
    """Whether a case's latest update, not its latest version, sets its status (never null)."""
    return upd.isNotNull() & F.coalesce(upd["t"] >= ver["reported_at"], F.lit(False))


def current_cases(state: DataFrame) -> DataFrame:
    """Live cases with their current status and the time it took effect.

    The latest event decides; at equal times an update beats the version. A
    deciding VOID removes the case; updates of unknown cases are dropped.
    """
    ver, upd = F.col("ver"), F.col("upd")
    decides = update_decides(ver, upd)
    live = state.where(ver.isNotNull() & ~(decides & (upd["prio"] == VOID_PRIORITY)))
    cols = []
    for c in CASE_COLUMNS:
        if c == "case_id":
            cols.append(F.col("case_id"))
        elif c == "case_status_id":
            cols.append(F.when(decides, upd["code"]).otherwise(ver["case_status_id"]).alias(c))
        else:
            cols.append(ver[c].alias(c))
    since = F.when(decides, upd["t"]).otherwise(ver["reported_at"]).alias("status_since")
    return live.select(*cols, since)


def apply_case_updates(incidents: DataFrame, case_updates: DataFrame) -> DataFrame:
    """The case table with the whole change feed merged in."""
    return current_cases(reduce_case_state(case_state_rows(_spread_versions(incidents), case_updates)))


class CaseStore:
    """The persisted case table, keyed by case_id, that status changes are upserted into."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.table = KeyedTable(spark, path, "case_id", buckets)

    def load_versions(self, incidents: DataFrame, case_updates: DataFrame | None = None) -> None:
        """Merge filed versions (and optionally a first batch of updates) into the store."""
        self.table.merge(case_state_rows(_spread_versions(incidents), case_updates), reduce_case_state)

    def apply_updates(self, batch: DataFrame) -> None:
        self.table.merge(case_state_rows(None, batch), reduce_case_state)

    def current(self) -> DataFrame:
        return current_cases(self.table.read())


def status_events(incidents: DataFrame | None, case_updates: DataFrame | None) -> DataFrame:
    """Status events (case_id, t, prio, code, filed); ``filed`` marks rows of the case table.

    A filing without a status is an event too, without effect: it tells that
    the case exists.
    """
    parts = []
    if incidents is not None:
        no_code = F.col("case_status_id").isNull()
        parts.append(incidents.select(
            "case_id", F.col("reported_at").alias("t"),
            F.when(no_code, F.lit(FILED_PRIORITY)).otherwise(F.lit(VERSION_PRIORITY)).alias("prio"),
            F.col("case_status_id").alias("code"), F.lit(True).alias("filed"),
        ))
    if case_updates is not None:
        parts.append(clean_updates(case_updates).select("case_id", "t", "prio", "code", F.lit(False).alias("filed")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def effective_events(events: DataFrame) -> DataFrame:
    """One row per case and instant: the event that takes effect there.

    A VOID goes first, then the STATUS with the greatest code, then the filed
    version. A max, so repeated rows and batches change nothing.
    """
    keys = ["case_id", "t"] + ([BUCKET] if BUCKET in events.columns else [])
    best = events.groupBy(*keys).agg(F.max(F.struct("prio", "code")).alias("e"), F.max("filed").alias("filed"))
    return best.select("case_id", "t", "e.prio", "e.code", "filed", *keys[2:])


# Cases with more events than this are spread over several tasks.
BUSY_CASE = 100_000


def history_from_events(events: DataFrame, span: int = DAY_MICROS, busy: int = BUSY_CASE) -> DataFrame:
    """Validity periods of the filed cases from their :func:`effective_events`.

    Each event sets the status from then on, a VOID clears it. A period runs
    from the event that began it to the next one that changed or cleared the
    status, so periods of a case never overlap and those that touch differ.
    ``events`` is read several times and should be stored. The events of a case
    are put in order by one task, except for cases with more than ``busy`` events,
    which are spread over many tasks (see ``operators.neighbours``).
    """
    hot = events.groupBy("case_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy)
    hot = [r.case_id for r in hot.select("case_id").where("case_id is not null").collect()]  # a few cases at most
    usual = _ordered_history(events.where(~F.col("case_id").isin(hot)) if hot else events)
    return usual.unionByName(_spread_history(events.where(F.col("case_id").isin(hot)), span)) if hot else usual


def _ordered_history(events: DataFrame) -> DataFrame:
    """Validity periods with one shuffle, by case."""
    case = Window.partitionBy("case_id")
    in_order = case.orderBy("t")
    events = spread(events.where("case_id is not null"), events.count(), "case_id")
    steps = events.withColumn("known", F.max("filed").over(case)).where(F.col("known") & (F.col("prio") >= VERSION_PRIORITY))
    steps = steps.select("case_id", "t", F.when(F.col("prio") != VOID_PRIORITY, F.col("code")).alias("status"))
    changes = steps.withColumn("before", F.lag("status").over(in_order)).where(~F.col("status").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("t").over(in_order)).where(F.col("status").isNotNull())
    return periods.select("case_id", F.col("status").alias("case_status_id"), F.col("t").alias("valid_from"), "valid_to")


def _spread_history(events: DataFrame, span: int) -> DataFrame:
    """Validity periods of cases with very many events."""
    filed = events.where("filed").select("case_id").distinct()
    steps = events.where(F.col("prio") >= VERSION_PRIORITY).join(filed, "case_id", "left_semi").select(
        "case_id", "t", F.when(F.col("prio") != VOID_PRIORITY, F.col("code")).alias("status")
    )
    steps = with_neighbour(steps, "case_id", "t", F.col("status"), "before", span=span)
    changes = steps.where(~F.col("status").eqNullSafe(F.col("before"))).drop("before")
    periods = with_neighbour(changes, "case_id", "t", F.col("t"), "valid_to", following=True, span=span)
    return periods.where(F.col("status").isNotNull()).select(
        "case_id", F.col("status").alias("case_status_id"), F.col("t").alias("valid_from"), "valid_to"
    )


def case_status_history(incidents: DataFrame, case_updates: DataFrame) -> DataFrame:
    """The status history of all cases, stored, so that several steps can read it."""
    rows = incidents.count() + case_updates.count()
    events = spread(status_events(incidents, case_updates), rows, "case_id", "t")
    events = stored(effective_events(events), "status_events")
    return stored(history_from_events(events), "status_periods")


class HistoryStore:
    """Status history kept as a slowly changing dimension.

    The event log and the history are both bucketed by case_id. A batch adds
    its events (a max, so re-applying changes nothing) and the history is
    rebuilt for the buckets whose log changed, also after a run that stopped in
    between. The log also keeps filings without a status and updates of cases
    not filed yet, so an update may arrive before its case.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS, event_writers_per_bucket: int = 1
    ):
        self.events = KeyedTable(spark, f"{path}/events", "case_id", buckets, event_writers_per_bucket)
        self.history = KeyedTable(spark, f"{path}/history", "case_id", buckets, event_writers_per_bucket)

    def load_versions(self, incidents: DataFrame, case_updates: DataFrame | None = None) -> None:
        """Add filed versions (and optionally a first batch of updates) to the history."""
        self.events.merge(status_events(incidents, case_updates), effective_events)
        self.history.follow(self.events, history_from_events)

    def apply_updates(self, batch: DataFrame) -> None:
        self.events.merge(status_events(None, batch), effective_events)
        self.history.follow(self.events, history_from_events)

    def read(self) -> DataFrame:
        return self.history.read()


def status_transition_counts(history: DataFrame) -> DataFrame:
    """How often a status period is directly followed by another (no void between).

    Periods of a case never overlap, so the direct successor of a period is
    the one starting exactly when it ends: an equi-join on (case, time), with
    no per-case ordering needed.
    """
    periods = history.count()
    ends = history.where(F.col("valid_to").isNotNull()).select(
        "case_id", F.col("valid_to").alias("__at"), F.col("case_status_id").alias("from_status")
    )
    starts = history.select(
        "case_id", F.col("valid_from").alias("__at"), F.col("case_status_id").alias("to_status")
    )
    ends, starts = (spread(side, periods, "case_id", "__at") for side in (ends, starts))
    return (
        ends.join(starts, ["case_id", "__at"])
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def status_dwell_times(history: DataFrame) -> DataFrame:
    """Per status: periods, closed periods and nearest-rank median and 90th percentile hours.

    Only closed periods (with a valid_to) have a duration; whole hours,
    rounded down. Durations are counted per (status, hours) first.
    """
    hours = F.floor(
        (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(3_600_000_000)
    ).cast("long")
    periods = history.select("case_status_id", hours.alias("hours"))
    stats = nearest_rank_percentiles(
        value_counts(periods, ["case_status_id"], "hours"), ["case_status_id"], "hours",
        {"median_hours": "1/2", "p90_hours": "9/10"},
    ).select(F.col("case_status_id").alias("__status"), "n", "median_hours", "p90_hours")
    counts = history.groupBy("case_status_id").agg(F.count(F.lit(1)).alias("periods"))
    out = counts.join(stats, counts["case_status_id"].eqNullSafe(stats["__status"]), "left")
    return out.select(
        "case_status_id", "periods",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("closed_periods"),
        "median_hours", "p90_hours",
    )


def reopened_cases(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Per area: cases with a status history, cases reopened, and reopenings.

    A reopening is an open-investigation period that is not the case's
    first period, i.e. the case went back under investigation after another
    status or after being voided.
    """
    is_open = F.col("case_status_id") == OPEN_CODE
    per_case = spread(history, history.count(), "case_id").groupBy("case_id").agg(
        F.count(F.when(is_open, 1)).alias("__open"),
        F.min_by("case_status_id", "valid_from").alias("__first"),
    ).select(
        "case_id",
        (F.col("__open") - F.when(F.col("__first") == OPEN_CODE, 1).otherwise(0)).alias("__reopen"),
    )
    areas = latest.select("case_id", "area_id")
    return (
        per_case.join(areas, "case_id")
        .groupBy("area_id")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count(F.when(F.col("__reopen") > 0, 1)).alias("reopened_cases"),
            F.sum("__reopen").cast("long").alias("reopenings"),
        )
    )


def days_to_arrest(latest: DataFrame, history: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Per crime label: cases, cases ever arrested, lower median days to the first arrest."""
    arrests = history.where(F.col("case_status_id").isin(*ARREST_CODES)).select("case_id", "valid_from")
    arrests = spread(arrests, history.count(), "case_id").groupBy("case_id").agg(F.min("valid_from").alias("first_arrest"))
    cases = join_lookup(
        latest.select("case_id", "crime_id", "date_occured"), crime_codes, "crime_id", "crime_id", "crime_desc"
    ).join(arrests, "case_id", "left")
    days = cases.select(
        F.col("crime_desc").alias("Crime"),
        F.datediff(utc_date("first_arrest"), F.col("date_occured")).alias("days"),
    )
    medians = nearest_rank_percentiles(
        value_counts(days, ["Crime"], "days"), ["Crime"], "days", {"median_days": "1/2"}
    ).select(F.col("Crime").alias("__crime"), F.col("median_days").cast("int"))
    counts = cases.groupBy(F.col("crime_desc").alias("Crime")).agg(
        F.count(F.lit(1)).alias("cases"), F.count("first_arrest").alias("arrested")
    )
    out = counts.join(medians, counts["Crime"].eqNullSafe(medians["__crime"]), "left")
    return out.select("Crime", "cases", "arrested", "median_days")


def open_case_backlog(current: DataFrame, as_of_micros: int | None) -> DataFrame:
    """Per area: live cases still under open investigation and how long they have been open.

    ``as_of_micros`` is the as-of instant in microseconds since the epoch.
    """
    open_cases = current.where(F.col("case_status_id") == OPEN_CODE)
    as_of_date = utc_date(F.timestamp_micros(F.lit(as_of_micros).cast("long")))
    days = open_cases.select("area_id", F.datediff(as_of_date, F.col("date_occured")).alias("open_days"))
    medians = nearest_rank_percentiles(
        value_counts(days, ["area_id"], "open_days"), ["area_id"], "open_days", {"median_open_days": "1/2"}
    ).select(F.col("area_id").alias("__area"), F.col("median_open_days").cast("int"))
    counts = open_cases.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("open_cases"), F.min("date_occured").alias("oldest_open_date")
    )
    out = counts.join(medians, counts["area_id"].eqNullSafe(medians["__area"]), "left")
    return out.select("area_id", "open_cases", "oldest_open_date", "median_open_days")


def latest_activity(incidents: DataFrame, case_updates: DataFrame) -> int | None:
    """Greatest reported_at or updated_at in epoch microseconds (one small action each)."""
    a = incidents.agg(F.max(F.unix_micros("reported_at"))).first()[0]
    b = case_updates.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    return max([x for x in (a, b) if x is not None], default=None)


def write_case_partitions(incidents: DataFrame, path: str, files_per_month: int = 8) -> None:
    """Write cases partitioned by occurrence Year and Month.

    Only the partitions present in ``incidents`` are replaced (dynamic
    overwrite), so rewriting one month leaves the others alone. Rows are
    spread over ``files_per_month`` writers per month by a hash of the row,
    so no month is written by one task.
    """
    salt = F.pmod(F.xxhash64(*incidents.columns), F.lit(files_per_month))
    staged = incidents.withColumn("Year", year_of("date_occured")).withColumn(
        "Month", month_of("date_occured")
    )
    (
        staged.repartition("Year", "Month", salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Year", "Month")
        .parquet(path)
    )


def read_case_partitions(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([
        *INCIDENTS.fields, T.StructField("Year", T.IntegerType()), T.StructField("Month", T.IntegerType())
    ])
    return spark.read.schema(schema).parquet(path)


def partition_row_counts(stored: DataFrame) -> DataFrame:
    """Rows per stored (Year, Month) partition; the null-date partition included."""
    return stored.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("rows"))


class MonthTotals:
    """Stored monthly case totals that newly filed batches are merged into.

    Each merge publishes a new snapshot of the totals together with the
    list of batch ids already applied, so merging the same batch twice
    changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = SnapshotTable(spark, path)

    def applied(self, batch_id: str) -> bool:
        batches = self.table.read("batches")
        return batches is not None and not batches.where(F.col("batch_id") == batch_id).isEmpty()

    def totals(self) -> DataFrame:
        data = self.table.read("data")
        if data is None:
            return self.spark.createDataFrame([], "Year int, Month int, CrimesPerMonth bigint")
        return data.orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("Month"))

    def merge(self, batch_id: str, incidents_batch: DataFrame) -> bool:
        if self.applied(batch_id):
            return False
        counts = crimes_per_month(incidents_batch)
        old = self.table.read("data")
        merged = counts if old is None else old.unionByName(counts)
        merged = merged.groupBy("Year", "Month").agg(F.sum("CrimesPerMonth").cast("long").alias("CrimesPerMonth"))
        ledger = self.spark.createDataFrame([(batch_id,)], "batch_id string")
        if old is not None:
            ledger = ledger.unionByName(self.table.read("batches"))
        self.table.publish({"data": merged.coalesce(1), "batches": ledger.coalesce(1)})
        return True


# Entry points over a folder of stored tables. Jobs that persist tables write
# into a fresh folder under the session's checkpoint location.

FEED_SPLIT = datetime(2023, 1, 1)


def _feed_batches(case_updates: DataFrame) -> list[DataFrame]:
    """The feed as two arrival batches (by received_at); arrival order does not matter."""
    return [
        case_updates.where(F.col("received_at") < utc_instant(FEED_SPLIT)),
        case_updates.where(F.col("received_at") >= utc_instant(FEED_SPLIT)),
    ]


def run_latest_case_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return write_latest_case_versions(t.incidents, fresh_dir(spark, "latest_case_versions"))


def _maintained_cases(spark: SparkSession, t: Tables) -> DataFrame:
    store = CaseStore(spark, fresh_dir(spark, "case_store"))
    first, second = _feed_batches(t.case_updates)
    store.load_versions(t.incidents, first)
    store.apply_updates(second)
    return store.current()


def run_apply_case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _maintained_cases(spark, Tables(spark, tables_dir))


def _maintained_history(spark: SparkSession, t: Tables) -> DataFrame:
    store = HistoryStore(spark, fresh_dir(spark, "status_history"))
    first, second = _feed_batches(t.case_updates)
    store.load_versions(t.incidents, first)
    store.apply_updates(second)
    return store.read()


def run_case_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _maintained_history(spark, Tables(spark, tables_dir))


def run_status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status_transition_counts(case_status_history(t.incidents, t.case_updates))


def run_status_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status_dwell_times(case_status_history(t.incidents, t.case_updates))


def run_reopened_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    history = case_status_history(t.incidents, t.case_updates)
    return reopened_cases(latest_case_versions(t.incidents), history)


def run_days_to_arrest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    history = case_status_history(t.incidents, t.case_updates)
    return days_to_arrest(latest_case_versions(t.incidents), history, t.crime_codes)


def run_case_status_per_crime_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    current = apply_case_updates(t.incidents, t.case_updates)
    return case_status_per_crime(current, t.crime_codes, t.case_statuses)


def run_open_case_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    as_of = latest_activity(t.incidents, t.case_updates)
    return open_case_backlog(apply_case_updates(t.incidents, t.case_updates), as_of)


def run_partitioned_case_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "case_partitions")
    write_case_partitions(Tables(spark, tables_dir).incidents, path)
    return partition_row_counts(read_case_partitions(spark, path))


MONTH_TOTALS_CUTOFF = datetime(2024, 7, 1)


def run_incremental_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    incidents = Tables(spark, tables_dir).incidents
    cutoff = utc_instant(MONTH_TOTALS_CUTOFF)
    totals = MonthTotals(spark, fresh_dir(spark, "month_totals"))
    totals.merge("before-cutoff", incidents.where(F.col("reported_at") < cutoff))
    totals.merge("from-cutoff", incidents.where(F.col("reported_at") >= cutoff))
    return totals.totals()
