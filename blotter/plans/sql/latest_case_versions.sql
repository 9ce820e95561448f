-- One row per case: the version with the greatest reported_at.
SELECT case_id, date_occured, area_id, crime_id, victim_age, victim_sex, victim_descent_id, premis_id,
       "Weapon_used_id", case_status_id, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS rn FROM incidents)
WHERE rn = 1
