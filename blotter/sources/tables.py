"""Loading the stored incident tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazily bound DataFrames over one folder of stored tables.

    Nothing is read until a query runs; each attribute is a plain scan, so
    Catalyst prunes columns and pushes filters into the parquet reader.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def incidents(self) -> DataFrame:
        return self._read("incidents")

    @cached_property
    def case_updates(self) -> DataFrame:
        return self._read("case_updates")

    @cached_property
    def intake_lines(self) -> DataFrame:
        return self._read("intake_lines")

    @cached_property
    def areas(self) -> DataFrame:
        return self._read("areas")

    @cached_property
    def premises(self) -> DataFrame:
        return self._read("premises")

    @cached_property
    def crime_codes(self) -> DataFrame:
        return self._read("crime_codes")

    @cached_property
    def weapons(self) -> DataFrame:
        return self._read("weapons")

    @cached_property
    def descents(self) -> DataFrame:
        return self._read("descents")

    @cached_property
    def case_statuses(self) -> DataFrame:
        return self._read("case_statuses")

    def lookups(self) -> dict[str, DataFrame]:
        return {
            "areas": self.areas,
            "premises": self.premises,
            "crime_codes": self.crime_codes,
            "weapons": self.weapons,
            "descents": self.descents,
            "case_statuses": self.case_statuses,
        }
