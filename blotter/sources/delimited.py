"""Pipe-delimited text tables with declared schemas, read leniently.

Defaults match how the case exports have always been read: a header line
that is skipped (its names are ignored; columns bind by position), fields
that do not parse become null and the row is kept, and padded text is kept.
Strict modes (``mode="FAILFAST"``, a ``dateFormat``) can be passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.schema import AREAS, CASE_STATUSES, CRIME_CODES, DESCENTS, EXPORT_FIELDS, PREMISES, WEAPONS
from blotter.storage import FileSystem

# File names of the seven inputs in the pipe-delimited layout, with their declared schemas.
STAR_FILES: dict[str, tuple[str, T.StructType]] = {
    "areas": ("areas.csv", AREAS),
    "crime_codes": ("crimes.csv", CRIME_CODES),
    "premises": ("premises.csv", PREMISES),
    "weapons": ("weapons.csv", WEAPONS),
    "descents": ("victim_descent.csv", DESCENTS),
    "case_statuses": ("case_status.csv", CASE_STATUSES),
    "incidents": ("criminal_cases.csv", EXPORT_FIELDS),
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "|",
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read delimited text with a declared schema; a missing path fails at this call."""
    reader = spark.read.schema(schema).option("sep", sep).option("header", header)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def load_star_schema(spark: SparkSession, in_dir: str, sep: str = "|") -> dict[str, DataFrame]:
    """The seven pipe-delimited inputs from one folder; fails if any file is missing."""
    fs = FileSystem(spark, in_dir)
    missing = [f for f, _ in STAR_FILES.values() if not fs.exists(f"{in_dir}/{f}")]
    if missing:
        raise FileNotFoundError(f"missing input files in {in_dir}: {', '.join(missing)}")
    return {name: read_delimited(spark, f"{in_dir}/{f}", schema, sep) for name, (f, schema) in STAR_FILES.items()}
