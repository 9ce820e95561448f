"""Exact nearest-rank percentiles that scale with skewed groups.

A percentile aggregate that buffers every value of a group would pull a hot
group (say one area holding a third of all rows) into one task's memory.
Here values are first counted per (group, value) with map-side combining;
the running totals are then taken over the counted rows, whose number per
group is bounded by the number of distinct values (days, ages), not rows.
The p-th percentile is the ceil(p * n)-th smallest value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_target(p: Fraction, n: Column) -> Column:
    """ceil(p * n) in exact integer arithmetic."""
    top = n * p.numerator + (p.denominator - 1)
    return ((top - F.pmod(top, F.lit(p.denominator))) / p.denominator).cast("long")


def value_counts(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """(group..., value, c): rows per distinct value, nulls in value excluded."""
    return df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("c"))


def nearest_rank_percentiles(
    counts: DataFrame,
    group: Sequence[str],
    value: str,
    percentiles: Mapping[str, Fraction | str | float],
    extra: Sequence[Column] = (),
    count_col: str = "c",
) -> DataFrame:
    """Percentiles per group from a (group, value, count) table.

    ``percentiles`` maps output names to p ("1/2", "9/10" or a Fraction).
    ``extra`` are further aggregates over the counted rows (columns
    ``value`` and ``count_col``). The output has the group columns, ``n``
    (the group's count), one column per percentile and the extras.
    """
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    running = counts.withColumn("__cum", F.sum(count_col).over(ordered)).withColumn(
        "__n", F.sum(count_col).over(whole)
    )
    picks = []
    for name, p in percentiles.items():
        frac = Fraction(p) if not isinstance(p, Fraction) else p
        picks.append(
            F.min(F.when(F.col("__cum") >= _rank_target(frac, F.col("__n")), F.col(value))).alias(name)
        )
    return running.groupBy(*group).agg(F.max("__n").alias("n"), *picks, *extra)
