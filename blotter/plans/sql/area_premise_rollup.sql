-- Area/premise counts with per-area subtotals and a grand total, marked by level.
SELECT CASE grouping(a.area, p.premis_desc) WHEN 0 THEN 'premise' WHEN 1 THEN 'area' ELSE 'all' END AS "level",
       a.area AS "Area", p.premis_desc AS "Premise", count(*) AS "NumberOfCrimes"
FROM incidents f
JOIN premises p ON f.premis_id = p.premis_id
JOIN areas a ON f.area_id = a.area_id
GROUP BY ROLLUP (a.area, p.premis_desc)
HAVING count(*) > 0
