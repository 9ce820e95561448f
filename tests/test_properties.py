"""Property tests: operators against plain-Python statements of their rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_int32
from blotter.operators.percentiles import nearest_rank_percentiles, value_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 40)), min_size=1, max_size=60))
def test_nearest_rank_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.p50, r.p90) for r in nearest_rank_percentiles(
        value_counts(df, ["g"], "v"), ["g"], "v", {"p50": "1/2", "p90": "9/10"}).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        expected[g] = (n, values[math.ceil(n / 2) - 1], values[-(-9 * n // 10) - 1])
    assert got == expected


INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")


def _rule(text):
    if text is None or not INTEGER_TEXT.fullmatch(text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(-2**40, 2**40).map(str),
    st.from_regex(r"[ +\-0-9.A]{0,12}", fullmatch=True),
    st.none(),
), min_size=1, max_size=40))
def test_integer_fields_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_int32(F.col("s"))).collect()]
    assert got == [_rule(t) for t in texts]


DATE_SHAPE = re.compile(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?")


def _date_rule(text):
    from datetime import date
    if text is None:
        return None
    m = DATE_SHAPE.fullmatch(text.strip(" "))
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return date(year, month, day) if year >= 1 else None
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(
    st.dates().map(lambda d: f"{d.year:04d}-{d.month}-{d.day}"),
    st.from_regex(r" ?[0-9]{3,5}(-[0-9]{1,3}){0,2}( [0-9:]{0,5}|T|x)? ?", fullmatch=True),
    st.none(),
), min_size=1, max_size=40))
def test_date_fields_follow_the_rule(spark, texts):
    from blotter.functions.parsing import parse_loose_date
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_loose_date(F.col("s"))).collect()]
    assert got == [_date_rule(t) for t in texts]
