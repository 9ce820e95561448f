-- Rows of the status change feed having each defect.
WITH d AS (SELECT case_id, updated_at, received_at, update_kind, case_status_id, count(*) AS k FROM case_updates GROUP BY ALL),
c AS (SELECT case_id, min(reported_at) AS first_report FROM incidents GROUP BY case_id),
x AS (
  SELECT d.*, c.first_report,
         upper(trim(d.case_status_id)) IN (SELECT status_id FROM case_statuses) AS known_code,
         count(*) OVER (PARTITION BY d.case_id, d.updated_at) AS same_time
  FROM d LEFT JOIN c USING (case_id)
),
s AS (
  SELECT sum(k - 1) AS repeated,
         count(*) FILTER (WHERE first_report IS NULL) AS unknown_case,
         count(*) FILTER (WHERE update_kind = 'STATUS' AND case_status_id IS NULL) AS null_code,
         count(*) FILTER (WHERE update_kind = 'STATUS' AND case_status_id IS NOT NULL AND NOT known_code) AS unknown_code,
         count(*) FILTER (WHERE case_status_id <> upper(trim(case_status_id))) AS unclean_code,
         count(*) FILTER (WHERE updated_at < first_report) AS before_report,
         count(*) FILTER (WHERE received_at > updated_at + INTERVAL 24 HOUR) AS late_arrival,
         count(*) FILTER (WHERE same_time > 1) AS conflict
  FROM x
)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM s
UNPIVOT (rows FOR issue IN (repeated, unknown_case, null_code, unknown_code, unclean_code, before_report, late_arrival, conflict))
