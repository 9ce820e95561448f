-- Rows returned by each of the twelve registered views.
SELECT 'CriminalCases' AS view_name, (SELECT count(*) FROM incidents) AS rows
UNION ALL
SELECT 'Areas' AS view_name, (SELECT count(*) FROM areas) AS rows
UNION ALL
SELECT 'Premises' AS view_name, (SELECT count(*) FROM premises) AS rows
UNION ALL
SELECT 'Crimes' AS view_name, (SELECT count(*) FROM crime_codes) AS rows
UNION ALL
SELECT 'Weapons' AS view_name, (SELECT count(*) FROM weapons) AS rows
UNION ALL
SELECT 'VictimDescent' AS view_name, (SELECT count(*) FROM descents) AS rows
UNION ALL
SELECT 'CaseStatus' AS view_name, (SELECT count(*) FROM case_statuses) AS rows
UNION ALL
SELECT 'CrimesPerAreaTBL', (SELECT count(*) FROM (SELECT a.area, p.premis_desc FROM incidents f JOIN premises p ON f.premis_id = p.premis_id JOIN areas a ON f.area_id = a.area_id GROUP BY 1, 2))
UNION ALL
SELECT 'TopTenCrimeTypesTBL', (SELECT least(10, count(*)) FROM (SELECT c.crime_desc FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id GROUP BY 1))
UNION ALL
SELECT 'CrimesPerMonthTBL', (SELECT count(*) FROM (SELECT year(date_occured), month(date_occured) FROM incidents GROUP BY 1, 2))
UNION ALL
SELECT 'CaseStatusPerCrimeTBL', (SELECT count(*) FROM (SELECT c.crime_desc, s.status_desc FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id JOIN case_statuses s ON f.case_status_id = s.status_id GROUP BY 1, 2))
UNION ALL
SELECT 'CrimesPerCountryGenderAgeTBL', (SELECT count(*) FROM (SELECT 1 FROM incidents f JOIN descents d ON f.victim_descent_id = d.descent_id GROUP BY CUBE (d.descent, f.victim_sex, f.victim_age) HAVING count(*) > 0))
