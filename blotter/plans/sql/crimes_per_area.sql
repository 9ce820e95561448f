-- Cases per area label over rows whose area matches the lookup.
SELECT a.area AS "Area", count(*) AS "NumberOfCrimes"
FROM incidents f JOIN areas a ON f.area_id = a.area_id
GROUP BY a.area
