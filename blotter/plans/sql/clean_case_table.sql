-- Live cases with repaired codes, labels and the number of discarded values.
WITH live AS (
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
), tidy AS (
  SELECT * REPLACE (
    upper(trim(victim_sex)) AS victim_sex, upper(trim(victim_descent_id)) AS victim_descent_id,
    upper(trim(case_status_id)) AS case_status_id)
  FROM live
), valid AS (
  SELECT t.*, a.area_id AS k1, area, c.crime_id AS k2, crime_desc, p.premis_id AS k3, premis_desc, w.weapon_id AS k4, weapon,
         d.descent_id AS k5, descent, s.status_id AS k6, status_desc,
         CASE WHEN victim_sex IN ('F', 'M', 'X') THEN victim_sex END AS k7,
         CASE WHEN victim_age BETWEEN 0 AND 120 THEN victim_age END AS k8
  FROM tidy t LEFT JOIN areas a ON t.area_id = a.area_id LEFT JOIN crime_codes c ON t.crime_id = c.crime_id
  LEFT JOIN premises p ON t.premis_id = p.premis_id LEFT JOIN weapons w ON t."Weapon_used_id" = w.weapon_id
  LEFT JOIN descents d ON t.victim_descent_id = d.descent_id LEFT JOIN case_statuses s ON t.case_status_id = s.status_id
)
SELECT case_id, date_occured, reported_at, status_since, k1 AS area_id, trim(area) AS "Area", k2 AS crime_id,
       trim(crime_desc) AS "Crime", k3 AS premis_id, trim(premis_desc) AS "Premise", k4 AS "Weapon_used_id",
       trim(weapon) AS "Weapon", k8 AS victim_age, k7 AS victim_sex, k5 AS victim_descent_id, trim(descent) AS "Descent",
       k6 AS case_status_id, trim(status_desc) AS "CaseStatus",
       CAST((area_id IS NOT NULL AND k1 IS NULL) AS INTEGER) + CAST((crime_id IS NOT NULL AND k2 IS NULL) AS INTEGER)
         + CAST((premis_id IS NOT NULL AND k3 IS NULL) AS INTEGER) + CAST(("Weapon_used_id" IS NOT NULL AND k4 IS NULL) AS INTEGER)
         + CAST((victim_descent_id IS NOT NULL AND k5 IS NULL) AS INTEGER) + CAST((case_status_id IS NOT NULL AND k6 IS NULL) AS INTEGER)
         + CAST((victim_sex IS NOT NULL AND k7 IS NULL) AS INTEGER) + CAST((victim_age IS NOT NULL AND k8 IS NULL) AS INTEGER) AS discarded
FROM valid
