-- Area-days with at least 10 cases and at least three times the mean of the 28 days before.
WITH d AS (
  SELECT area_id, date_occured AS day, count(*) AS cases FROM incidents
  WHERE area_id IS NOT NULL AND date_occured IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, coalesce(sum(cases) OVER (PARTITION BY area_id ORDER BY day
                                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28.0 AS trailing_mean,
         min(day) OVER (PARTITION BY area_id) AS first_day
  FROM d
)
SELECT area_id, day, cases, trailing_mean FROM s
WHERE date_diff('day', first_day, day) >= 28 AND cases >= 10 AND cases >= 3 * trailing_mean
