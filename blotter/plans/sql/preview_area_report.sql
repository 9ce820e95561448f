-- First twenty rows of the area/premise report in its order.
SELECT a.area AS "Area", p.premis_desc AS "Premise", count(p.premis_id) AS "NumberOfCrimes"
FROM incidents f
JOIN premises p ON f.premis_id = p.premis_id
JOIN areas a ON f.area_id = a.area_id
GROUP BY a.area, p.premis_desc
ORDER BY 1 ASC NULLS FIRST, 3 DESC, 2 ASC NULLS FIRST
LIMIT 20
