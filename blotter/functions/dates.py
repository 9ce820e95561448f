"""Calendar expressions. All are built-in Spark expressions (codegen, no Python)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def year_of(col: Column | str) -> Column:
    """Calendar year as INT; null stays null."""
    return F.year(col).cast("int")


def month_of(col: Column | str) -> Column:
    """Month 1-12 as INT; null stays null."""
    return F.month(col).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE, for range windows over days."""
    return F.unix_date(F.col(d) if isinstance(d, str) else d)


def month_number(d: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1) of a DATE."""
    return F.year(d) * 12 + F.month(d) - 1


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def utc_instant(when: datetime) -> Column:
    """A timestamp literal for an instant; naive datetimes are taken as UTC."""
    aware = when if when.tzinfo else when.replace(tzinfo=timezone.utc)
    micros = int(aware.timestamp()) * 1_000_000 + aware.microsecond
    return F.timestamp_micros(F.lit(micros))
