-- Per area and every month of its span: cases, previous month's cases, percent change.
WITH m AS (
  SELECT area_id, year(date_occured) * 12 + month(date_occured) - 1 AS m, count(*) AS cases FROM incidents
  WHERE area_id IS NOT NULL AND date_occured IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT area_id, unnest(range(min(m), max(m) + 1)) AS m FROM m GROUP BY area_id
), f AS (
  SELECT s.area_id, s.m, coalesce(m.cases, 0) AS cases FROM s LEFT JOIN m USING (area_id, m)
), p AS (
  SELECT *, coalesce(lag(cases) OVER (PARTITION BY area_id ORDER BY m), 0) AS prev_cases FROM f
)
SELECT area_id, CAST(m // 12 AS INTEGER) AS "Year", CAST(m % 12 + 1 AS INTEGER) AS "Month",
       CAST(cases AS BIGINT) AS cases, CAST(prev_cases AS BIGINT) AS prev_cases,
       CASE WHEN prev_cases <> 0 THEN 100.0 * (cases - prev_cases) / prev_cases END AS pct_change
FROM p
