-- Fields that a version of a case changed against the version just before it.
WITH v AS (
  SELECT DISTINCT * FROM incidents
), t AS (
  SELECT case_id, reported_at, unnest([
    {field: 'date_occured', value: strftime(date_occured, '%Y-%m-%d')}, {field: 'area_id', value: CAST(area_id AS VARCHAR)},
    {field: 'crime_id', value: CAST(crime_id AS VARCHAR)}, {field: 'victim_age', value: CAST(victim_age AS VARCHAR)},
    {field: 'victim_sex', value: victim_sex}, {field: 'victim_descent_id', value: victim_descent_id},
    {field: 'premis_id', value: CAST(premis_id AS VARCHAR)}, {field: 'Weapon_used_id', value: CAST("Weapon_used_id" AS VARCHAR)},
    {field: 'case_status_id', value: case_status_id}]) AS f
  FROM v
), w AS (
  SELECT case_id, reported_at, f.field AS field, f.value AS new_value,
         lag(f.value) OVER versions AS old_value, row_number() OVER versions AS version
  FROM t WINDOW versions AS (PARTITION BY case_id, f.field ORDER BY reported_at)
)
SELECT case_id, reported_at, field, old_value, new_value FROM w
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
