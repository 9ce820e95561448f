-- Victim ages outside 0..120 and sex codes other than F, M, X, with row counts.
SELECT 'victim_age' AS field, CAST(victim_age AS VARCHAR) AS value, count(*) AS rows
FROM incidents WHERE victim_age < 0 OR victim_age > 120 GROUP BY 2
UNION ALL
SELECT 'victim_sex', victim_sex, count(*) FROM incidents
WHERE victim_sex IS NOT NULL AND victim_sex NOT IN ('F', 'M', 'X') GROUP BY 2
