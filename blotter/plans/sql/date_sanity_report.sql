-- Rows per date plausibility class.
WITH c AS (
  SELECT CASE WHEN date_occured IS NULL THEN 'no_date'
              WHEN CAST(reported_at AT TIME ZONE 'UTC' AS DATE) < date_occured THEN 'reported_before_occurred'
              WHEN date_diff('day', date_occured, CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) > 365 THEN 'reported_after_365_days'
              ELSE 'ok' END AS date_class
  FROM incidents
)
SELECT k.date_class, count(c.date_class) AS rows
FROM (VALUES ('no_date'), ('reported_before_occurred'), ('reported_after_365_days'), ('ok')) k(date_class)
LEFT JOIN c USING (date_class) GROUP BY k.date_class
