"""A corpus preparation pipeline: each stage works on what the stage before it kept.

Every stage takes ``(spark, docs, sf_dir)``; :func:`run` writes each result to
the shared checkpoint folder and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import default_tokenizer, encode_documents
from blotter.llm.decontamination import drop_contaminated, read_benchmark
from blotter.llm.line_dedup import drop_repeated_lines
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.quality import keep_good_documents
from blotter.llm.scratch import Scratch, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeated lines go; a document goes only if nothing but repeated lines was in it."""
    cut = drop_repeated_lines(docs)
    left = cut.where(F.col(cut.columns[-1]).isNull() | (F.length(F.trim("text")) > 0)).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, from a similarity of 0.8 up, stays."""
    return drop_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of every text."""
    return encode_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    scratch = Scratch(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
