-- Rows per (year, month) partition of occurrence, the null-date partition included.
SELECT CAST(year(date_occured) AS INTEGER) AS "Year", CAST(month(date_occured) AS INTEGER) AS "Month", count(*) AS rows
FROM incidents GROUP BY 1, 2
