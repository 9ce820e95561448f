"""Declared schemas and published names of the incident star schema.

Every table is read with a declared schema, never an inferred one. Two
families exist:

* the stored tables (parquet): 64-bit keys and UTC timestamps;
* the pipe-delimited case export files: the ten-column layout with 32-bit
  integer keys that the export format has always used.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Case fact as stored: one row per filed version of a case.
INCIDENTS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("date_occured", T.DateType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("crime_id", T.LongType()),
    T.StructField("victim_age", T.IntegerType()),
    T.StructField("victim_sex", T.StringType()),
    T.StructField("victim_descent_id", T.StringType()),
    T.StructField("premis_id", T.LongType()),
    T.StructField("Weapon_used_id", T.LongType()),
    T.StructField("case_status_id", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

CASE_UPDATES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("update_kind", T.StringType()),
    T.StructField("case_status_id", T.StringType()),
])

INTAKE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def _lookup(key: str, key_type: T.DataType, label: str) -> T.StructType:
    return T.StructType([T.StructField(key, key_type), T.StructField(label, T.StringType())])


AREAS = _lookup("area_id", T.LongType(), "area")
PREMISES = _lookup("premis_id", T.LongType(), "premis_desc")
CRIME_CODES = _lookup("crime_id", T.LongType(), "crime_desc")
WEAPONS = _lookup("weapon_id", T.LongType(), "weapon")
DESCENTS = _lookup("descent_id", T.StringType(), "descent")
CASE_STATUSES = _lookup("status_id", T.StringType(), "status_desc")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "incidents": INCIDENTS,
    "case_updates": CASE_UPDATES,
    "intake_lines": INTAKE_LINES,
    "areas": AREAS,
    "premises": PREMISES,
    "crime_codes": CRIME_CODES,
    "weapons": WEAPONS,
    "descents": DESCENTS,
    "case_statuses": CASE_STATUSES,
}

# The six code lookups: table name -> (key column, label column).
LOOKUPS: dict[str, tuple[str, str]] = {
    "areas": ("area_id", "area"),
    "premises": ("premis_id", "premis_desc"),
    "crime_codes": ("crime_id", "crime_desc"),
    "weapons": ("weapon_id", "weapon"),
    "descents": ("descent_id", "descent"),
    "case_statuses": ("status_id", "status_desc"),
}

# Fact column that refers to each lookup.
FACT_KEYS: dict[str, str] = {
    "areas": "area_id",
    "crime_codes": "crime_id",
    "premises": "premis_id",
    "weapons": "Weapon_used_id",
    "descents": "victim_descent_id",
    "case_statuses": "case_status_id",
}

# The ten fields of a case export line, in file order, with the types the
# export format declares.
EXPORT_FIELDS = T.StructType([
    T.StructField("case_id", T.IntegerType()),
    T.StructField("date_occured", T.DateType()),
    T.StructField("area_id", T.IntegerType()),
    T.StructField("crime_id", T.IntegerType()),
    T.StructField("victim_age", T.IntegerType()),
    T.StructField("victim_sex", T.StringType()),
    T.StructField("victim_descent_id", T.StringType()),
    T.StructField("premis_id", T.IntegerType()),
    T.StructField("Weapon_used_id", T.IntegerType()),
    T.StructField("case_status_id", T.StringType()),
])

# SQL view names under which analysts know the seven inputs.
INPUT_VIEWS: dict[str, str] = {
    "incidents": "CriminalCases",
    "areas": "Areas",
    "premises": "Premises",
    "crime_codes": "Crimes",
    "weapons": "Weapons",
    "descents": "VictimDescent",
    "case_statuses": "CaseStatus",
}

# The five published count reports: report name -> (result view, export file).
REPORT_NAMES: dict[str, tuple[str, str]] = {
    "crimes_per_area_premise": ("CrimesPerAreaTBL", "CrimesPerArea.csv"),
    "top_crime_types": ("TopTenCrimeTypesTBL", "TopTenCrimes.csv"),
    "crimes_per_month": ("CrimesPerMonthTBL", "CrimesPerMonth.csv"),
    "case_status_per_crime": ("CaseStatusPerCrimeTBL", "CaseStatusPerCrime.csv"),
    "victim_profile_cube": ("CrimesPerCountryGenderAgeTBL", "CrimesPerCountryGenderAge.csv"),
}

# Status codes that mean an arrest (adult and juvenile).
ARREST_CODES = ("AR", "JR")
# Status code of a case still under open investigation.
OPEN_CODE = "IO"
