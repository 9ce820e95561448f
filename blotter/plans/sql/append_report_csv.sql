-- The monthly report appended twice: every row appears twice.
WITH r AS (
  SELECT CAST(year(date_occured) AS INTEGER) AS "Year", CAST(month(date_occured) AS INTEGER) AS "Month",
         count(month(date_occured)) AS "CrimesPerMonth"
  FROM incidents GROUP BY 1, 2
)
SELECT * FROM r UNION ALL SELECT * FROM r
