-- The five premise labels with most cases per area label; ties at the cut kept.
SELECT "Area", "Premise", "NumberOfCrimes", CAST("rank" AS INTEGER) AS "rank" FROM (
  SELECT a.area AS "Area", p.premis_desc AS "Premise", count(*) AS "NumberOfCrimes",
         rank() OVER (PARTITION BY a.area ORDER BY count(*) DESC) AS "rank"
  FROM incidents f JOIN premises p ON f.premis_id = p.premis_id JOIN areas a ON f.area_id = a.area_id
  GROUP BY a.area, p.premis_desc)
WHERE "rank" <= 5
