"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    A distributed union-find: every round hangs the neighbours of each node
    under the smallest one they know, first the larger neighbours, then the
    smaller ones, until every node points straight at its root. Only nodes that
    have a link appear; a link with a missing end is ignored.
    """
    up = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")
    )
    up = scratch.keep(up.where("node > to").distinct(), "links")
    before = None
    while True:
        both = up.unionByName(up.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (
            both.where("to > node").join(low, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        )
        low = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(low, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        up = scratch.keep(
            smaller.unionByName(low.select("node", F.col("low").alias("to"))).where("node > to").distinct(), "links"
        )
        now = up.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = up.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return up.select("node", F.col("to").alias("component")).unionByName(roots)
