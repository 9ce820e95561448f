-- Latest versions with the change feed merged in: the latest event decides, voided cases removed.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS rn FROM incidents) WHERE rn = 1
), u AS (
  SELECT DISTINCT case_id, updated_at AS t, CASE WHEN update_kind = 'VOID' THEN 2 ELSE 1 END AS prio,
         CASE WHEN update_kind = 'VOID' THEN NULL ELSE upper(trim(case_status_id)) END AS code
  FROM case_updates
  WHERE update_kind = 'VOID' OR case_status_id IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY t DESC, prio DESC, code DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
)
SELECT v.case_id, v.date_occured, v.area_id, v.crime_id, v.victim_age, v.victim_sex, v.victim_descent_id, v.premis_id,
       v."Weapon_used_id",
       CASE WHEN b.t >= v.reported_at THEN b.code ELSE v.case_status_id END AS case_status_id,
       v.reported_at,
       CASE WHEN b.t >= v.reported_at THEN b.t ELSE v.reported_at END AS status_since
FROM v LEFT JOIN best b USING (case_id)
WHERE NOT (b.t IS NOT NULL AND b.t >= v.reported_at AND b.prio = 2)
