"""Permissive field parsing for pipe-delimited case export lines.

The export format is read leniently: a field that does not parse becomes
null and the line is kept. These expressions reproduce that behaviour with
built-in Spark functions only, so parsing runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import EXPORT_FIELDS

FIELD_SEPARATOR = "|"
BYTE_ORDER_MARK = "﻿"

# Plain optionally signed decimal digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A four-digit year, optionally with a 1-2 digit month, optionally with a 1-2
# digit day followed by an optional time.
_DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return; it is line-ending residue, not data."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """All '|'-separated fields of a line, empty ones included."""
    return F.split(line, r"\|", -1)


def blank_to_null(field: Column) -> Column:
    return F.when(field != "", field)


def parse_int32(field: Column) -> Column:
    """Plain decimal digits that fit 32 bits, else null ('7.0', ' 7', 'NA' -> null)."""
    return F.when(field.rlike(_INTEGER_TEXT), field.try_cast(T.IntegerType()))


def parse_loose_date(field: Column) -> Column:
    """Year-month-day with one- or two-digit parts, optionally followed by a time.

    'yyyy-mm' means the first of the month and 'yyyy' January 1st; impossible
    dates and other forms ('03/09/2021', '2021-02-30', 'N/A') become null.
    Spark's own lenient string-to-date conversion does the work; the shape
    check in front of it keeps out forms it would also take (signed or
    five-digit years).
    """
    trimmed = F.trim(field)
    return F.when(trimmed.rlike(_DATE_TEXT), trimmed.try_cast(T.DateType()))


def parse_field(field: Column, data_type: T.DataType) -> Column:
    value = blank_to_null(field)
    if isinstance(data_type, T.IntegerType):
        return parse_int32(value)
    if isinstance(data_type, T.DateType):
        return parse_loose_date(value)
    return value


def typed_export_columns(fields: Column) -> list[Column]:
    """The ten typed export columns bound by position from a field array.

    Missing fields are null and extra fields are ignored.
    """
    return [
        parse_field(F.get(fields, i), f.dataType).alias(f.name)
        for i, f in enumerate(EXPORT_FIELDS.fields)
    ]


def defective_value(fields: Column) -> Column:
    """True when a non-empty field other than case_id fails to parse."""
    checks = []
    for i, f in enumerate(EXPORT_FIELDS.fields):
        if i == 0 or isinstance(f.dataType, T.StringType):
            continue
        raw = F.get(fields, i)
        checks.append((raw != "") & parse_field(raw, f.dataType).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))
