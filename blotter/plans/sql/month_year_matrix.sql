-- Monthly counts as a matrix: a row per month, a column per year present, 0 where none.
PIVOT (
  SELECT CAST(month(date_occured) AS INTEGER) AS "Month", CAST(year(date_occured) AS INTEGER) AS y, count(*) AS n
  FROM incidents WHERE date_occured IS NOT NULL GROUP BY 1, 2
) ON y USING CAST(coalesce(sum(n), 0) AS BIGINT) GROUP BY "Month"
