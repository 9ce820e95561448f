"""Contiguous shards of nearly equal size.

Rows are ordered by key, dealt into blocks of neighbouring keys, and each
block's bytes are summed. The few block totals give every block its offset in
the whole corpus; adding the running sum inside the block gives every row its
global byte position, and the positions are cut at equal targets. No task sees
more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.scratch import Scratch, read_documents

SHARDS = 8


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 plus one for its end mark; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(
    rows: DataFrame, n_shards: int, key: str = "doc_id", size: Column | None = None
) -> DataFrame:
    """``rows`` with ``shard`` (0 to n-1) and ``slot`` (gapless from 0 inside the shard).

    Shards are contiguous in ``key`` order (nulls first; rows of equal key in
    the order of their content) and differ in size by at most about one row.
    Columns already named shard or slot are replaced. An empty input gives an
    empty result; with fewer rows than shards some shards stay empty.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    size = text_size(F.col("text")) if size is None else size
    content = F.struct(*[F.col(f"`{c}`") for c in columns])
    dealt = rows.select(
        content.alias("row"),
        F.col(key).alias("key"),
        F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("tie"),
        size.cast("long").alias("size"),
    )
    # The sequence number only separates identical rows, so that a key with
    # very many rows still spreads over blocks.
    dealt = dealt.withColumn("seq", F.monotonically_increasing_id())
    order = ["key", "tie", "seq"]
    blocks = Scratch(spark, "shards").keep(
        dealt.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "blocks"
    )

    # One row per block, so this window stays small however large the corpus.
    earlier = Window.partitionBy(F.lit(0)).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = (
        blocks.groupBy("block")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select(
            "block",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("total"),
        )
    )
    inside = Window.partitionBy("block").orderBy(*order)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = (
        blocks.join(F.broadcast(offsets), "block")
        .withColumn("rank", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.least(F.lit(n_shards - 1), F.floor(middle / (F.col("total") / n_shards))).cast("int"))
    )
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "row.*", "shard", (F.col("rank") - F.col("first")).cast("long").alias("slot")
    )


def write_shards(rows: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write ``rows`` under ``path`` as one folder per shard, each in slot order."""
    placed = balanced_shards(rows, n_shards, key)
    placed.repartition(n_shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    sized = read_documents(spark, tables_dir).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sized, SHARDS, size=F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
