-- Case numbers filed more than once, with distinct versions and first/last filing times.
WITH v AS (SELECT *, count(*) AS k FROM incidents GROUP BY ALL)
SELECT case_id, sum(k) AS rows, count(*) AS versions,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM v GROUP BY case_id HAVING sum(k) > 1
