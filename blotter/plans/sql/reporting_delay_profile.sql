-- Per area: nearest-rank median and 90th percentile, maximum and negative reporting delays in days.
WITH d AS (
  SELECT area_id, CAST(date_diff('day', date_occured, CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS delay
  FROM incidents WHERE date_occured IS NOT NULL
), r AS (
  SELECT area_id, delay, row_number() OVER (PARTITION BY area_id ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY area_id) AS n
  FROM d
)
SELECT area_id, max(n) AS cases,
       CAST(min(delay) FILTER (WHERE rn >= ceil(n * 0.5)) AS INTEGER) AS median_days,
       CAST(min(delay) FILTER (WHERE rn >= (n * 9 + 9) // 10) AS INTEGER) AS p90_days,
       CAST(max(delay) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM r GROUP BY area_id
