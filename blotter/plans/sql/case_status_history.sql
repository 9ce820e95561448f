-- Status validity periods per case from its versions and cleaned, de-duplicated updates.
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
)
SELECT case_id, status AS case_status_id, t AS valid_from, valid_to
FROM c WHERE status IS NOT NULL AND (valid_to IS NULL OR valid_to > t)
