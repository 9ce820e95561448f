-- Mean victim age per area label and year, rounded half to even, 0 where no rows.
PIVOT (
  SELECT a.area AS "Area", CAST(year(f.date_occured) AS INTEGER) AS y, round_even(avg(f.victim_age), 0) AS m
  FROM incidents f JOIN areas a ON f.area_id = a.area_id
  WHERE f.date_occured IS NOT NULL AND f.victim_age IS NOT NULL GROUP BY 1, 2
) ON y USING CAST(coalesce(sum(m), 0) AS BIGINT) GROUP BY "Area"
