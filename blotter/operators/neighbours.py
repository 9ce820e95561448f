"""The row before or after each row of the same key, in order of time.

A window over a whole key would put all rows of a very active key into one task.
Here the ordered windows run per key and day; the value that crosses a day comes
from a small table with one row per key and active day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def with_neighbour(
    df: DataFrame, key: str, at: str, value: Column, out: str, following: bool = False, span: int = DAY_MICROS
) -> DataFrame:
    """``df`` with column ``out``: ``value`` of the row just before each row (or just after it).

    Rows are those with the same ``key``; no two of them may share a time. The
    first row of a key (the last one) gets null. ``span`` is the width of a
    window in microseconds and changes no result. ``df`` is read twice.
    """
    rows = df.withColumn("__span", F.floor(F.unix_micros(at) / F.lit(span)).cast("long"))
    # In a struct, so that a neighbour's null differs from no neighbour.
    boxed = F.struct(value.alias("v"))
    shift, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    spans = rows.groupBy(key, "__span").agg(edge(boxed, F.col(at)).alias("__edge"))
    beyond = shift("__edge").over(Window.partitionBy(key).orderBy("__span"))
    spans = spans.select(key, "__span", beyond.alias("__beyond"))
    inside = shift(boxed).over(Window.partitionBy(key, "__span").orderBy(at))
    joined = rows.withColumn("__inside", inside).join(spans, [key, "__span"])
    return joined.withColumn(out, F.coalesce("__inside", "__beyond")["v"]).drop("__span", "__inside", "__beyond")
