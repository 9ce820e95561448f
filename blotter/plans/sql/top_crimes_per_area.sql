-- The three crime labels with most cases per area label; ties at the cut kept.
SELECT "Area", "Crime", "NumberOfCrimes", CAST("rank" AS INTEGER) AS "rank" FROM (
  SELECT a.area AS "Area", c.crime_desc AS "Crime", count(*) AS "NumberOfCrimes",
         rank() OVER (PARTITION BY a.area ORDER BY count(*) DESC) AS "rank"
  FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id JOIN areas a ON f.area_id = a.area_id
  GROUP BY a.area, c.crime_desc)
WHERE "rank" <= 3
