-- Cases per area label and premise label; both lookups must match; the premise key is counted.
SELECT a.area AS "Area", p.premis_desc AS "Premise", count(p.premis_id) AS "NumberOfCrimes"
FROM incidents f
JOIN premises p ON f.premis_id = p.premis_id
JOIN areas a ON f.area_id = a.area_id
GROUP BY a.area, p.premis_desc
