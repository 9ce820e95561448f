-- Lookup codes whose labels are null, shared, padded, or equal to another after cleaning.
WITH l AS (
  SELECT 'areas' AS lookup, CAST(area_id AS VARCHAR) AS code, area AS label FROM areas
  UNION ALL SELECT 'premises', CAST(premis_id AS VARCHAR), premis_desc FROM premises
  UNION ALL SELECT 'crime_codes', CAST(crime_id AS VARCHAR), crime_desc FROM crime_codes
  UNION ALL SELECT 'weapons', CAST(weapon_id AS VARCHAR), weapon FROM weapons
  UNION ALL SELECT 'descents', descent_id, descent FROM descents
  UNION ALL SELECT 'case_statuses', status_id, status_desc FROM case_statuses
), n AS (
  SELECT *, upper(trim(regexp_replace(nfc_normalize(label), '\s+', ' ', 'g'))) AS norm FROM l
)
SELECT lookup, code, label, 'null_label' AS problem FROM n WHERE label IS NULL
UNION ALL
SELECT lookup, code, label, 'shared_label' FROM n a
WHERE EXISTS (SELECT 1 FROM n b WHERE b.lookup = a.lookup AND b.label = a.label AND b.code <> a.code)
UNION ALL
SELECT lookup, code, label, 'padded_label' FROM n WHERE regexp_matches(label, '^\s|\s$')
UNION ALL
SELECT lookup, code, label, 'near_duplicate' FROM n a
WHERE EXISTS (SELECT 1 FROM n b WHERE b.lookup = a.lookup AND b.norm = a.norm AND b.label <> a.label)
