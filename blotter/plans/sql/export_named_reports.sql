-- Data rows of each of the five named exports: the row counts of the five reports.
SELECT 'CrimesPerArea.csv' AS export_name, (SELECT count(*) FROM (SELECT a.area, p.premis_desc FROM incidents f JOIN premises p ON f.premis_id = p.premis_id JOIN areas a ON f.area_id = a.area_id GROUP BY 1, 2)) AS rows
UNION ALL
SELECT 'TopTenCrimes.csv' AS export_name, (SELECT least(10, count(*)) FROM (SELECT c.crime_desc FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id GROUP BY 1)) AS rows
UNION ALL
SELECT 'CrimesPerMonth.csv' AS export_name, (SELECT count(*) FROM (SELECT year(date_occured), month(date_occured) FROM incidents GROUP BY 1, 2)) AS rows
UNION ALL
SELECT 'CaseStatusPerCrime.csv' AS export_name, (SELECT count(*) FROM (SELECT c.crime_desc, s.status_desc FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id JOIN case_statuses s ON f.case_status_id = s.status_id GROUP BY 1, 2)) AS rows
UNION ALL
SELECT 'CrimesPerCountryGenderAge.csv' AS export_name, (SELECT count(*) FROM (SELECT 1 FROM incidents f JOIN descents d ON f.victim_descent_id = d.descent_id GROUP BY CUBE (d.descent, f.victim_sex, f.victim_age) HAVING count(*) > 0)) AS rows
