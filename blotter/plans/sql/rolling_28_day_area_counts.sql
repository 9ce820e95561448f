-- Per area and every day of its span: cases and the total over that day and the 27 before it.
WITH d AS (
  SELECT area_id, date_occured AS day, count(*) AS cases FROM incidents
  WHERE area_id IS NOT NULL AND date_occured IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT area_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY area_id
), f AS (
  SELECT s.area_id, s.day, coalesce(d.cases, 0) AS cases FROM s LEFT JOIN d USING (area_id, day)
)
SELECT area_id, day, cases,
       CAST(sum(cases) OVER (PARTITION BY area_id ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS cases_28d
FROM f
