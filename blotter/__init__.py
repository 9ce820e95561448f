"""blotter: incident case analytics on Spark.

Count reports, case lifecycle tables, intake validation, quality audits,
time series, estimates, analytics and streaming jobs over a star schema of
case records and code lookups. See the README for the module map.
"""

__version__ = "0.1.0"
