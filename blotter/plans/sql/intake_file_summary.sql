-- Per export file: arrival, lines, blank, rejected and accepted lines, byte order mark.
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
), t AS (
  SELECT file_name, max(received_at) AS received_at, count(*) AS lines,
         count(*) FILTER (WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') = '') AS blank
  FROM intake_lines GROUP BY file_name
), v AS (
  SELECT file_name, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, count(*) FILTER (WHERE reason IS NULL) AS accepted
  FROM c GROUP BY file_name
)
SELECT t.file_name, t.received_at, t.lines, t.blank, coalesce(v.rejected, 0) AS rejected,
       coalesce(v.accepted, 0) AS accepted, coalesce(h.bom, false) AS bom
FROM t LEFT JOIN v USING (file_name) LEFT JOIN h USING (file_name)
