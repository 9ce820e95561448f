-- Cases per area label and year as a matrix, 0 where none.
PIVOT (
  SELECT a.area AS "Area", CAST(year(f.date_occured) AS INTEGER) AS y, count(*) AS n
  FROM incidents f JOIN areas a ON f.area_id = a.area_id
  WHERE f.date_occured IS NOT NULL GROUP BY 1, 2
) ON y USING CAST(coalesce(sum(n), 0) AS BIGINT) GROUP BY "Area"
