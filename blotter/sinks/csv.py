"""CSV outputs: appended report folders, named exports replaced atomically, previews.

Exports are comma-separated with a header line. Spark's CSV writer defaults
are kept: values with commas are quoted, nulls are empty fields and text is
trimmed of surrounding white space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.storage import FileSystem


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a result into a folder as CSV part files with a header (append keeps old files)."""
    df.write.csv(path, header=True, mode=mode)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in the result's order, printed to the console and returned."""
    head = df.limit(n)
    head.show(n, truncate=False)
    return head


def export_named_reports(
    reports: dict[str, DataFrame], out_dir: str, names: dict[str, str]
) -> dict[str, str]:
    """Publish each report as one named CSV file and return {report: path}.

    Every report is first written completely into a private staging folder;
    only when all are written is each previous export replaced by an atomic
    overwriting rename. A failed run therefore leaves the old exports
    untouched, and files in ``out_dir`` that are not exports are never
    touched.

    Each report is coalesced to one partition after its sort, which keeps
    its order. The reports are aggregates whose size is bounded by the
    lookups, so one writer per report suffices.
    """
    spark = next(iter(reports.values())).sparkSession
    fs = FileSystem(spark, out_dir)
    fs.mkdirs(out_dir)
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        staged: dict[str, str] = {}
        for report, df in reports.items():
            target = f"{staging}/{report}"
            df.coalesce(1).write.csv(target, header=True, mode="errorifexists")
            parts = [p for p in fs.list(target) if p.rsplit("/", 1)[-1].startswith("part-")]
            folder, name = parts[0].rsplit("/", 1)
            # A local checksum side file would travel with the rename; it is ours to drop.
            if fs.exists(f"{folder}/.{name}.crc"):
                fs.delete(f"{folder}/.{name}.crc")
            staged[report] = parts[0]
        published = {}
        for report, src in staged.items():
            dst = f"{out_dir.rstrip('/')}/{names[report]}"
            fs.replace(src, dst)
            published[report] = dst
    finally:
        # Also after a failure, so that no half-written files stay behind.
        fs.delete(staging)
    return published
