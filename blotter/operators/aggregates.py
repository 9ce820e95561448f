"""Reusable aggregation shapes: lookup labelling, top-k, ranking, cube, pivot.

The fact table grows with the data; the code lookups do not. Reports that
group by lookup labels therefore count the fact by its code columns first
(partial aggregation runs map-side, so a hot code such as one crime type
holding a tenth of all rows is combined before the shuffle), then join the
few aggregated rows to the lookups and re-aggregate by label. The shuffle
carries one row per code combination and task, never the fact rows, and the
joins see only small inputs, which the planner broadcasts after checking
their size against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    label: str,
    alias: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Attach a lookup label by exact key equality.

    Inner joins drop null and unknown codes, so each report states which
    lookups must match. The lookup key column is not carried over.
    """
    dim = lookup.select(F.col(lookup_key).alias("__key"), F.col(label).alias(alias or label))
    joined = df.join(dim, df[fact_key] == dim["__key"], how)
    return joined.drop("__key")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in the given order (planned as a bounded top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, group: Sequence[str], measure: str, max_rank: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep rows whose rank within their group is at most ``max_rank``.

    rank = 1 + number of rows in the group with a strictly larger measure, so
    ties at the cut are all kept. Applied to aggregated rows, whose number per
    group is bounded by the lookup sizes.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(measure))
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= max_rank)


def share_within(df: DataFrame, group: Sequence[str], measure: str, share_col: str) -> DataFrame:
    """measure divided by its group's total."""
    w = Window.partitionBy(*group)
    return df.withColumn(share_col, F.col(measure) / F.sum(measure).over(w))


def cube_sum(
    df: DataFrame, dims: Sequence[str], measure: str, out: str, marker: str | None = None
) -> DataFrame:
    """Cube over pre-aggregated rows, summing their counts.

    Expanding 2^n copies of each aggregated group instead of each fact row
    keeps the cube's Expand small however large the fact is.
    """
    aggs = [F.sum(measure).alias(out)]
    if marker:
        aggs.insert(0, F.grouping_id(*dims).alias(marker))
    return df.cube(*dims).agg(*aggs)


def pivot_mean_rounded(
    df: DataFrame,
    index: Sequence[str],
    columns: str,
    values: str,
    column_values: Sequence | None = None,
) -> DataFrame:
    """Long to wide with the mean per cell, rounded half to even, empty cells 0.

    Rows with a null index or column value are dropped first, so no null
    column and no null row appear. Pivot columns come from the data unless
    given; their number is bounded by the distinct column values.
    """
    clean = df.dropna(subset=[*index, columns])
    grouped = clean.groupBy(*index)
    pivoted = (
        grouped.pivot(columns, list(column_values)) if column_values is not None
        else grouped.pivot(columns)
    ).agg(F.avg(values))
    value_cols = [c for c in pivoted.columns if c not in index]
    return pivoted.select(
        *index,
        *[F.coalesce(F.bround(F.col(f"`{c}`"), 0), F.lit(0.0)).cast("long").alias(c) for c in value_cols],
    )


def pivot_count(
    df: DataFrame, index: Sequence[str], columns: str, measure: str
) -> DataFrame:
    """Long to wide summing a count measure, empty cells 0, null column values dropped."""
    clean = df.where(F.col(columns).isNotNull())
    pivoted = clean.groupBy(*index).pivot(columns).agg(F.sum(measure))
    value_cols = [c for c in pivoted.columns if c not in index]
    return pivoted.select(
        *index, *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in value_cols]
    )
