-- Per column of the case table: rows, null rows and distinct non-null values.
SELECT * FROM (
  SELECT 'case_id' AS column_name, count(*) AS rows, count(*) - count(case_id) AS null_rows, count(DISTINCT case_id) AS distinct_values FROM incidents
  UNION ALL SELECT 'date_occured', count(*), count(*) - count(date_occured), count(DISTINCT date_occured) FROM incidents
  UNION ALL SELECT 'area_id', count(*), count(*) - count(area_id), count(DISTINCT area_id) FROM incidents
  UNION ALL SELECT 'crime_id', count(*), count(*) - count(crime_id), count(DISTINCT crime_id) FROM incidents
  UNION ALL SELECT 'victim_age', count(*), count(*) - count(victim_age), count(DISTINCT victim_age) FROM incidents
  UNION ALL SELECT 'victim_sex', count(*), count(*) - count(victim_sex), count(DISTINCT victim_sex) FROM incidents
  UNION ALL SELECT 'victim_descent_id', count(*), count(*) - count(victim_descent_id), count(DISTINCT victim_descent_id) FROM incidents
  UNION ALL SELECT 'premis_id', count(*), count(*) - count(premis_id), count(DISTINCT premis_id) FROM incidents
  UNION ALL SELECT 'Weapon_used_id', count(*), count(*) - count("Weapon_used_id"), count(DISTINCT "Weapon_used_id") FROM incidents
  UNION ALL SELECT 'case_status_id', count(*), count(*) - count(case_status_id), count(DISTINCT case_status_id) FROM incidents
  UNION ALL SELECT 'reported_at', count(*), count(*) - count(reported_at), count(DISTINCT reported_at) FROM incidents
)
