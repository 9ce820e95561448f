-- Cases per crime label and status label, each live case once with its current status.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS rn FROM incidents) WHERE rn = 1
), u AS (
  SELECT DISTINCT case_id, updated_at AS t, CASE WHEN update_kind = 'VOID' THEN 2 ELSE 1 END AS prio,
         CASE WHEN update_kind = 'VOID' THEN NULL ELSE upper(trim(case_status_id)) END AS code
  FROM case_updates WHERE update_kind = 'VOID' OR case_status_id IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY t DESC, prio DESC, code DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
), cur AS (
  SELECT v.crime_id, CASE WHEN b.t >= v.reported_at THEN b.code ELSE v.case_status_id END AS case_status_id
  FROM v LEFT JOIN best b USING (case_id)
  WHERE NOT (b.t IS NOT NULL AND b.t >= v.reported_at AND b.prio = 2)
)
SELECT c.crime_desc AS "Crime", s.status_desc AS "CaseStatus", count(s.status_desc) AS "NumberOfCrimes"
FROM cur f JOIN crime_codes c ON f.crime_id = c.crime_id JOIN case_statuses s ON f.case_status_id = s.status_id
GROUP BY 1, 2
