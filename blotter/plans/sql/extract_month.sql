-- Month of occurrence per case row.
SELECT case_id, CAST(month(date_occured) AS INTEGER) AS "Month" FROM incidents
