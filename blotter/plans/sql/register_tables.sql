-- Rows returned by each of the seven input views.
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
