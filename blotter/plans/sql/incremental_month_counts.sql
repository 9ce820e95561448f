-- Monthly totals over all rows, as the incremental merge must end with.
SELECT CAST(year(date_occured) AS INTEGER) AS "Year", CAST(month(date_occured) AS INTEGER) AS "Month",
       count(month(date_occured)) AS "CrimesPerMonth"
FROM incidents GROUP BY 1, 2
