-- Data line texts delivered at least twice.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM intake_lines
), d AS (
  SELECT file_name, line_no, line, text, string_split(text, '|') AS f FROM l WHERE line_no <> 1 AND text <> ''
)
SELECT text AS line, count(*) AS copies, count(DISTINCT file_name) AS files FROM d GROUP BY text HAVING count(*) >= 2
