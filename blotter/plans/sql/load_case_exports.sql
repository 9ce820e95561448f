-- Per case number: its last accepted export line and how many accepted lines it had.
WITH parsed AS (
  WITH l AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM intake_lines
  ), d AS (
    SELECT file_name, line_no, line, text, string_split(text, '|') AS f FROM l WHERE line_no <> 1 AND text <> ''
  )
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(nullif(f[1], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[1], '') AS INTEGER) END AS "case_id",
         CASE WHEN regexp_full_match(trim(nullif(f[2], '')), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?') THEN try_cast(printf('%s-%02d-%02d', split_part(trim(nullif(f[2], '')), '-', 1), CAST(split_part(trim(nullif(f[2], '')), '-', 2) AS INTEGER), CAST(regexp_extract(split_part(trim(nullif(f[2], '')), '-', 3), '^[0-9]+') AS INTEGER)) AS DATE) WHEN regexp_full_match(trim(nullif(f[2], '')), '[0-9]{4}-[0-9]{1,2}') THEN try_cast(printf('%s-%02d-01', split_part(trim(nullif(f[2], '')), '-', 1), CAST(split_part(trim(nullif(f[2], '')), '-', 2) AS INTEGER)) AS DATE) WHEN regexp_full_match(trim(nullif(f[2], '')), '[0-9]{4}') THEN try_cast(trim(nullif(f[2], '')) || '-01-01' AS DATE) END AS "date_occured",
         CASE WHEN regexp_full_match(nullif(f[3], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[3], '') AS INTEGER) END AS "area_id",
         CASE WHEN regexp_full_match(nullif(f[4], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[4], '') AS INTEGER) END AS "crime_id",
         CASE WHEN regexp_full_match(nullif(f[5], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[5], '') AS INTEGER) END AS "victim_age",
         nullif(f[6], '') AS "victim_sex",
         nullif(f[7], '') AS "victim_descent_id",
         CASE WHEN regexp_full_match(nullif(f[8], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[8], '') AS INTEGER) END AS "premis_id",
         CASE WHEN regexp_full_match(nullif(f[9], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[9], '') AS INTEGER) END AS "Weapon_used_id",
         nullif(f[10], '') AS "case_status_id"
  FROM d
), rejected AS (
  WITH l AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM intake_lines
  ), d AS (
    SELECT file_name, line_no, line, text, string_split(text, '|') AS f FROM l WHERE line_no <> 1 AND text <> ''
  ), h AS (
    SELECT file_name, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header,
           starts_with(line, chr(65279)) AS bom
    FROM intake_lines WHERE line_no = 1
  ), c AS (
    SELECT d.*, CASE
        WHEN d.text = h.header THEN 'header'
        WHEN len(d.f) <> 10 THEN 'field_count'
        WHEN f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER) END) IS NULL THEN 'bad_case_id'
        WHEN (f[2] IS NOT NULL AND f[2] <> '' AND (CASE WHEN regexp_full_match(trim(f[2]), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?') THEN try_cast(printf('%s-%02d-%02d', split_part(trim(f[2]), '-', 1), CAST(split_part(trim(f[2]), '-', 2) AS INTEGER), CAST(regexp_extract(split_part(trim(f[2]), '-', 3), '^[0-9]+') AS INTEGER)) AS DATE) WHEN regexp_full_match(trim(f[2]), '[0-9]{4}-[0-9]{1,2}') THEN try_cast(printf('%s-%02d-01', split_part(trim(f[2]), '-', 1), CAST(split_part(trim(f[2]), '-', 2) AS INTEGER)) AS DATE) WHEN regexp_full_match(trim(f[2]), '[0-9]{4}') THEN try_cast(trim(f[2]) || '-01-01' AS DATE) END) IS NULL) OR (f[3] IS NOT NULL AND f[3] <> '' AND (CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END) IS NULL) OR (f[4] IS NOT NULL AND f[4] <> '' AND (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END) IS NULL) OR (f[5] IS NOT NULL AND f[5] <> '' AND (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INTEGER) END) IS NULL) OR (f[8] IS NOT NULL AND f[8] <> '' AND (CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN try_cast(f[8] AS INTEGER) END) IS NULL) OR (f[9] IS NOT NULL AND f[9] <> '' AND (CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN try_cast(f[9] AS INTEGER) END) IS NULL) THEN 'bad_value'
      END AS reason
    FROM d LEFT JOIN h USING (file_name)
  )
  SELECT file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL
), accepted AS (
  SELECT p.*, l.received_at
  FROM parsed p JOIN intake_lines l USING (file_name, line_no)
  WHERE NOT EXISTS (SELECT 1 FROM rejected r WHERE r.file_name = p.file_name AND r.line_no = p.line_no)
)
SELECT case_id, date_occured, area_id, crime_id, victim_age, victim_sex, victim_descent_id, premis_id,
       "Weapon_used_id", case_status_id, file_name, line_no, count(*) OVER (PARTITION BY case_id) AS deliveries
FROM accepted
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
