-- Calendar year of occurrence per case row.
SELECT case_id, CAST(year(date_occured) AS INTEGER) AS "Year" FROM incidents
