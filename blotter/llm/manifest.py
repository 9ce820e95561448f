"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Inside a group (say a language) each eight neighbouring
nodes are hashed into one, level by level, until one is left, the group's root;
the group roots form the same kind of tree above them. A row's proof holds the
digests beside its path to the root, so that anyone who has the row and the proof
can recompute the root, and a changed row gives another one.

Windows run over blocks of neighbouring rows. On each level, lag and lead columns
at the fixed distance of that level's nodes supply the siblings, masked by the
node's slot and the length of its run, and the first child of each run hashes the
parent. A block covers several levels at once; block roots go on to the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.positions import number_rows
from blotter.llm.scratch import Scratch

FANOUT = 8
LEVELS = 4  # tree levels per block of FANOUT ** LEVELS rows


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and itself; null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf has with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds ``path`` (siblings on the levels of a block) and ``top`` (the block's root, in its first row).

    ``nodes`` has _group, pos, n and node. A group that is down to one node
    keeps it.
    """
    nodes = nodes.withColumn("_block", F.floor(F.col("pos") / FANOUT**levels).cast("long"))
    block = Window.partitionBy("_group", "_block").orderBy("pos")
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    current, steps = "node", []
    for level in range(levels):
        apart = FANOUT**level
        number = F.floor(F.col("pos") / apart)
        count = F.ceil(F.col("n") / apart)
        slot = number % FANOUT
        run = F.least(F.lit(FANOUT), count - number + slot)
        before = [F.when(slot >= k, F.lag(current, k * apart).over(block)) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead(current, k * apart).over(block)) for k in range(1, FANOUT)]
        mine = (F.col("pos") % apart == 0) & (count > 1)
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        step, parent = f"_step{level}", f"_node{level}"
        nodes = nodes.withColumn(step, F.when(mine, siblings))
        first_child = F.col("pos") % (apart * FANOUT) == 0
        hashed = F.when(count > 1, digest(F.col(current), F.col(f"{step}.after"))).otherwise(F.col(current))
        nodes = nodes.withColumn(parent, F.when(first_child, hashed))
        current = parent
        # The rows below a node have the siblings that its first row found.
        steps.append(F.last(step, ignorenulls=True).over(so_far))
    kept = [c for c in nodes.columns if not c.startswith(("_step", "_node"))]
    return nodes.select(*kept, F.array_compact(F.array(*steps)).alias("path"), F.col(current).alias("top"))


def _paths(nodes: DataFrame, largest: int, levels: int, scratch: Scratch) -> DataFrame:
    """``nodes`` with the whole ``path`` of each node and the root of its group as ``top``."""
    size = FANOUT**levels
    climbed = _climb(nodes, levels)
    roots = climbed.where(F.col("pos") % size == 0).select(
        "_group", F.col("_block").alias("pos"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("node")
    )
    roots = scratch.keep(roots, "block-roots")
    if largest > size:
        roots = _paths(roots, -(-largest // size), levels, scratch)
    else:
        roots = roots.select("*", F.array().cast(climbed.schema["path"].dataType).alias("path"), F.col("node").alias("top"))
    above = roots.select(
        F.col("_group").alias("_g"), F.col("pos").alias("_b"), F.col("path").alias("_above"), F.col("top").alias("_top")
    )
    joined = climbed.join(above, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_block") == F.col("_b")))
    kept = [c for c in nodes.columns if c not in ("path", "top")]
    return joined.select(*kept, F.concat("path", "_above").alias("path"), F.col("_top").alias("top"))


def _tree(rows: DataFrame, group: str, order: str, leaf: str, levels: int, scratch: Scratch) -> DataFrame:
    """(row, _group, path, top) for the rows, packed into one column so that no name can clash."""
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.col(group).alias("_group"), F.col(order).alias("_key"), F.col(leaf).alias("node"),
    )
    nodes = number_rows(packed, "_group", ["_key", "node"], scratch)
    largest = nodes.agg(F.max("n")).first()[0] or 0
    return _paths(nodes, largest, levels, scratch)


def merkle_manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``rows`` with the root of their group (``subroot``), the ``root`` of all and each row's ``path``.

    Rows carry their digest in ``leaf`` (see :func:`leaf_digest`) and are taken
    in order of ``key`` inside each ``group``; groups are ordered by name, null
    first. Rows of equal key follow their digests, so equal rows may swap
    places without changing any digest. ``path`` lists the siblings (``before``
    and ``after`` the node) from the leaf up; check a row with
    :func:`root_from`. Columns already named like the three new ones are
    replaced. An empty input gives an empty result. Texts never matter here, as
    only digests are moved.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("subroot", "root", "path")])
    leaves = _tree(rows, group, key, leaf, levels, scratch)
    subroots = leaves.where("pos = 0").select(F.col("_group").alias("name"), F.lit(0).alias("all"), F.col("top").alias("subroot"))
    groups = _tree(scratch.keep(subroots, "subroots"), "all", "name", "subroot", levels, scratch)
    groups = scratch.keep(
        groups.select(F.col("row.name").alias("_name"), F.col("path").alias("_above"), F.col("top").alias("root")), "root"
    )
    joined = leaves.join(groups, F.col("_group").eqNullSafe(F.col("_name")))
    return joined.select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "_above").alias("path"))
