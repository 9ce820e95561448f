-- Cases for every calendar month between the first and last month of occurrence.
WITH m AS (
  SELECT year(date_occured) * 12 + month(date_occured) - 1 AS m, count(*) AS cases FROM incidents
  WHERE date_occured IS NOT NULL GROUP BY 1
), s AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM m)
SELECT CAST(s.m // 12 AS INTEGER) AS "Year", CAST(s.m % 12 + 1 AS INTEGER) AS "Month", CAST(coalesce(m.cases, 0) AS BIGINT) AS cases
FROM s LEFT JOIN m USING (m)
