-- Per crime label: cases, cases ever arrested, lower median days from occurrence to first arrest.
WITH e AS (
  SELECT DISTINCT case_id, reported_at AS t, 0 AS prio, case_status_id AS code FROM incidents WHERE case_status_id IS NOT NULL
  UNION
  SELECT DISTINCT u.case_id, u.updated_at, CASE WHEN u.update_kind = 'VOID' THEN 2 ELSE 1 END,
         CASE WHEN u.update_kind = 'VOID' THEN NULL ELSE upper(trim(u.case_status_id)) END
  FROM case_updates u
  WHERE (u.update_kind = 'VOID' OR u.case_status_id IS NOT NULL)
    AND u.case_id IN (SELECT case_id FROM incidents)
), o AS (
  -- Of the events at one instant only one takes effect.
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY case_id, t ORDER BY prio DESC, code DESC NULLS LAST) = 1
), s AS (
  SELECT *, CASE WHEN prio = 2 THEN NULL ELSE code END AS status,
         lag(CASE WHEN prio = 2 THEN NULL ELSE code END) OVER (PARTITION BY case_id ORDER BY t, prio, code NULLS FIRST) AS prev
  FROM o
), c AS (
  SELECT *, lead(t) OVER (PARTITION BY case_id ORDER BY t, prio, code NULLS FIRST) AS valid_to
  FROM s WHERE status IS DISTINCT FROM prev
), arrest AS (
  SELECT case_id, min(t) AS first_arrest FROM c
  WHERE status IN ('AR', 'JR') AND (valid_to IS NULL OR valid_to > t) GROUP BY case_id
), v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS rn FROM incidents) WHERE rn = 1
), k AS (
  SELECT cc.crime_desc AS "Crime", a.first_arrest,
         date_diff('day', v.date_occured, CAST(a.first_arrest AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM v JOIN crime_codes cc ON v.crime_id = cc.crime_id LEFT JOIN arrest a USING (case_id)
), r AS (
  SELECT "Crime", days, row_number() OVER (PARTITION BY "Crime" ORDER BY days) AS rn,
         count(*) OVER (PARTITION BY "Crime") AS n
  FROM k WHERE days IS NOT NULL
), m AS (
  SELECT "Crime", CAST(min(days) FILTER (WHERE rn >= (n + 1) // 2) AS INTEGER) AS median_days FROM r GROUP BY 1
)
SELECT k."Crime", count(*) AS cases, count(k.first_arrest) AS arrested, any_value(m.median_days) AS median_days
FROM k LEFT JOIN m ON k."Crime" IS NOT DISTINCT FROM m."Crime"
GROUP BY k."Crime"
