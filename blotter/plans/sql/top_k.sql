-- The ten areas with the most cases.
SELECT a.area AS "Area", count(*) AS "NumberOfCrimes" FROM incidents f JOIN areas a ON f.area_id = a.area_id
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 10
