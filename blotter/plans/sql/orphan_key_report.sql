-- Per fact code column: null rows, rows matching the lookup exactly, orphan rows and orphan values.
WITH v AS (
  SELECT 'area_id' AS fact_column, CAST(area_id AS VARCHAR) AS value, area_id IN (SELECT area_id FROM areas) AS hit FROM incidents
  UNION ALL SELECT 'crime_id', CAST(crime_id AS VARCHAR), crime_id IN (SELECT crime_id FROM crime_codes) FROM incidents
  UNION ALL SELECT 'premis_id', CAST(premis_id AS VARCHAR), premis_id IN (SELECT premis_id FROM premises) FROM incidents
  UNION ALL SELECT 'Weapon_used_id', CAST("Weapon_used_id" AS VARCHAR), "Weapon_used_id" IN (SELECT weapon_id FROM weapons) FROM incidents
  UNION ALL SELECT 'victim_descent_id', victim_descent_id, victim_descent_id IN (SELECT descent_id FROM descents) FROM incidents
  UNION ALL SELECT 'case_status_id', case_status_id, case_status_id IN (SELECT status_id FROM case_statuses) FROM incidents
)
SELECT fact_column,
       count(*) FILTER (WHERE value IS NULL) AS null_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND hit) AS matched_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT hit) AS orphan_rows,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT hit) AS orphan_values
FROM v GROUP BY fact_column
