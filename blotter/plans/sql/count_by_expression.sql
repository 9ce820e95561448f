-- Months of occurrence counted per year and month.
SELECT CAST(year(date_occured) AS INTEGER) AS y, CAST(month(date_occured) AS INTEGER) AS m, count(month(date_occured)) AS n
FROM incidents GROUP BY 1, 2
