"""Finding faults in chat conversations and repairing their structure.

Faults are found with DataFrame functions over all turns. The parser then sees one
letter per turn, so that the longest conversation stays small, and its plan is joined
back to the turns. See ``role_grammar`` for what a legal conversation is and what a
repair costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.manifest import leaf_digest
from blotter.llm.positions import number_rows
from blotter.llm.role_grammar import AUDIT, repair
from blotter.llm.scratch import Scratch

SPACE = " \t\n\x0b\f\r"
PIECE = 1_000  # turns whose letters or plans travel together
LEGAL_NEIGHBOURS = ("su", "ua", "au")


_REPAIR = T.StructType([
    T.StructField("cost", T.LongType()),
    T.StructField("illegal", T.LongType()),
    T.StructField("pieces", T.ArrayType(T.StringType())),
    T.StructField("tail", T.StringType()),
    T.StructField("audit", T.StringType()),
])


@F.pandas_udf(_REPAIR)
def _repaired(turns: pd.Series, initials: pd.Series) -> pd.DataFrame:
    seen, rows = {}, []
    for key in zip(turns, initials):
        if key not in seen:
            cost, plans, tail = repair(key[0])
            pairs = zip(key[1], key[1][1:])
            seen[key] = (
                cost, sum(a + b not in LEGAL_NEIGHBOURS for a, b in pairs),
                ["".join(plans[i : i + PIECE]) for i in range(0, len(plans), PIECE)],
                tail, ("".join(plans) + tail).translate(AUDIT),
            )
        rows.append(seen[key])
    return pd.DataFrame(rows, columns=_REPAIR.names)


def _letters(rows: DataFrame, group: list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per group, each text column joined in the given order."""
    listed = F.array_sort(F.collect_list(F.struct(order, *columns))).alias("_all")
    joined = [F.array_join(F.col(f"_all.{c}"), "").alias(c) for c in columns]
    return rows.groupBy(*group).agg(listed).select(*group, *joined)


class ConversationRepair:
    """The repair of all conversations in a table of turns (conv_id, turn, role, text).

    Turns are taken by number, those without one first; turns of equal number by
    role and text. A null role or text counts as empty, a null conv_id as a
    conversation of its own. Repeated turns are duplicates. Other columns are
    ignored. An empty table gives empty results.
    """

    def __init__(self, turns: DataFrame):
        self._scratch = Scratch(turns.sparkSession, "conversations")
        blank = F.lit("")
        rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
        self._turns = self._scratch.keep(number_rows(rows, "conv_id", ["turn", "role", "text"], self._scratch), "turns")
        self._plans = self._scratch.keep(self._planned(), "plans")

    def _faults(self) -> DataFrame:
        """Turns with their first fault: blank, duplicate (of an earlier turn), truncated, or none."""
        content = leaf_digest(F.col("role"), F.col("text"))
        stripped = F.rtrim(F.col("text"), F.lit(SPACE))
        turns = self._turns.select(
            "conv_id", "turn", "pos", F.substring("role", 1, 1).alias("initial"), content.alias("content"),
            (stripped == "").alias("blank"), (~F.substring(stripped, -1, 1).isin(".", "!", "?")).alias("cut_off"),
        )
        # Only contents that occur again are joined back.
        repeated = turns.groupBy(F.col("conv_id").alias("_conv"), F.col("content").alias("_content")).agg(
            F.min("pos").alias("_first"), F.count("*").alias("_n")
        ).where("_n > 1")
        same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("content") == F.col("_content"))
        fault = (
            F.when(F.col("blank"), "blank").when(F.col("pos") > F.col("_first"), "duplicate").when(F.col("cut_off"), "truncated")
        )
        return turns.join(repeated, same, "left").select("conv_id", "turn", "pos", "initial", fault.alias("fault"))

    def _planned(self) -> DataFrame:
        """One row per conversation: its faults and its repair."""
        known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
        letter = (
            F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
        )
        faults = self._scratch.keep(
            self._faults().select("conv_id", "turn", "pos", "fault", letter.alias("letter"), known.alias("initial")), "faults"
        )
        pieces = _letters(
            faults.withColumn("piece", F.floor(F.col("pos") / PIECE)), ["conv_id", "piece"], "pos", ["letter", "initial"]
        )
        whole = _letters(pieces, ["conv_id"], "piece", ["letter", "initial"])
        counts = faults.groupBy(F.col("conv_id").alias("_conv"), "turn").agg(
            *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
        ).groupBy("_conv").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
            *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        )
        return whole.join(counts, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", _repaired("letter", "initial").alias("r")
        )

    def report(self) -> DataFrame:
        """Per conversation: missing turn numbers, faults, illegal neighbours, and cost and audit of the repair.

        The audit has one letter per edit, in order: K keep, R other role, D delete, I insert.
        """
        return self._plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "r.illegal", "r.cost", "r.audit")

    def repaired_turns(self) -> DataFrame:
        """The turns that are left, in order of (pos, part): conv_id, pos, part, role, text."""
        pieces = self._plans.select(F.col("conv_id").alias("_conv"), F.posexplode("r.pieces").alias("_piece", "_plans"))
        plans = pieces.select("_conv", "_piece", F.posexplode(F.regexp_extract_all("_plans", F.lit("([ua]*[KDUA])"))).alias("_i", "plan"))
        plans = plans.withColumn("_pos", F.col("_piece") * PIECE + F.col("_i"))
        planned = self._turns.join(plans, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("pos") == F.col("_pos")))
        edit = F.substring("plan", -1, 1)
        role = F.when(edit == "U", "user").when(edit == "A", "assistant").otherwise(F.col("role"))
        own = F.when(edit != "D", F.array(F.struct(role.alias("role"), F.col("text").alias("text")))).otherwise(F.array())
        turns = planned.select("conv_id", "pos", F.posexplode(F.concat(_inserted(F.col("plan")), own)).alias("part", "t"))
        ends = self._plans.select(
            "conv_id", F.length("r.audit").cast("long").alias("pos"), F.posexplode(_inserted(F.col("r.tail"))).alias("part", "t")
        )
        return turns.unionByName(ends).select("conv_id", "pos", "part", "t.role", "t.text")


def _inserted(plan: Column) -> Column:
    """The empty turns that a plan inserts."""
    roles = F.regexp_extract_all(plan, F.lit("([ua])"))
    return F.transform(
        roles, lambda r: F.struct(F.when(r == "u", "user").otherwise("assistant").alias("role"), F.lit("").alias("text"))
    )


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per conversation from turns that come in order; no conversation is held in memory."""
    current, digest, started = None, None, False

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([current], kind), "sha256": [digest.hexdigest()]})

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if started and conv == current:
                digest.update(b"\n")
            else:
                if started:
                    yield result()
                current, digest, started = conv, sha256(), True
            digest.update(line.encode())
    if started:
        yield result()


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text`` from :meth:`ConversationRepair.repaired_turns`."""
    lines = turns.select("conv_id", "pos", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "part").select("conv_id", "line")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_hash_in_order, f"conv_id {kind}, sha256 string")
