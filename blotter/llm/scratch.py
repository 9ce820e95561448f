"""Helpers the corpus operators share: stored steps, size-checked joins, free names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import table_path
from blotter.storage import FileSystem, fresh_dir

# Rows of at most a few numbers each: about 100 MB once broadcast.
MAX_BROADCAST_ROWS = 2_000_000

# Spark then removes the shuffle files of a query as soon as it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


class Scratch:
    """Steps of one run, each written to the shared checkpoint folder and read back.

    A stored step survives lost executors, cuts the lineage and has a known
    row count. Its shuffle files go at once, as nothing reads them again. Steps
    that nothing reads any more can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._made = 0

    def path(self, name: str) -> str:
        self._made += 1
        return f"{self.root}/{self._made:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        before = self.spark.conf.get(_CLEAN_UP, None)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_CLEAN_UP)
            else:
                self.spark.conf.set(_CLEAN_UP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a step that :meth:`keep` wrote in this run."""
        path = stored.scratch_path
        if path.startswith(self.root):
            FileSystem(self.spark, path).delete(path)


def hinted(small: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast of a narrow side only if its counted rows are few."""
    return F.broadcast(small) if rows <= max_rows else small
