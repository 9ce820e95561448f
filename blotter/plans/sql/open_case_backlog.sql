-- Per area: live cases whose current status is IO, the oldest such occurrence and lower median days open.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS rn FROM incidents) WHERE rn = 1
), u AS (
  SELECT DISTINCT case_id, updated_at AS t, CASE WHEN update_kind = 'VOID' THEN 2 ELSE 1 END AS prio,
         CASE WHEN update_kind = 'VOID' THEN NULL ELSE upper(trim(case_status_id)) END AS code
  FROM case_updates WHERE update_kind = 'VOID' OR case_status_id IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY t DESC, prio DESC, code DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
), cur AS (
  SELECT v.area_id, v.date_occured, CASE WHEN b.t >= v.reported_at THEN b.code ELSE v.case_status_id END AS case_status_id
  FROM v LEFT JOIN best b USING (case_id)
  WHERE NOT (b.t IS NOT NULL AND b.t >= v.reported_at AND b.prio = 2)
), as_of AS (
  SELECT CAST(greatest((SELECT max(reported_at) FROM incidents), (SELECT max(updated_at) FROM case_updates)) AT TIME ZONE 'UTC' AS DATE) AS a
), o AS (
  SELECT area_id, date_occured, date_diff('day', date_occured, (SELECT a FROM as_of)) AS days
  FROM cur WHERE case_status_id = 'IO'
), r AS (
  SELECT area_id, days, row_number() OVER (PARTITION BY area_id ORDER BY days) AS rn, count(*) OVER (PARTITION BY area_id) AS n
  FROM o WHERE days IS NOT NULL
), m AS (
  SELECT area_id, CAST(min(days) FILTER (WHERE rn >= (n + 1) // 2) AS INTEGER) AS median_open_days FROM r GROUP BY 1
)
SELECT o.area_id, count(*) AS open_cases, min(o.date_occured) AS oldest_open_date, any_value(m.median_open_days) AS median_open_days
FROM o LEFT JOIN m ON o.area_id IS NOT DISTINCT FROM m.area_id
GROUP BY o.area_id
