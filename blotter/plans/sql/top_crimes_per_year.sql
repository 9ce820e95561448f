-- The ten crime labels with most cases per year of occurrence; ties at the cut kept.
SELECT "Year", "Crime", "NumberOfCrimes", CAST("rank" AS INTEGER) AS "rank" FROM (
  SELECT "Year", "Crime", count(*) AS "NumberOfCrimes",
         rank() OVER (PARTITION BY "Year" ORDER BY count(*) DESC) AS "rank"
  FROM (SELECT CAST(year(f.date_occured) AS INTEGER) AS "Year", c.crime_desc AS "Crime"
        FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id
        WHERE f.date_occured IS NOT NULL)
  GROUP BY 1, 2)
WHERE "rank" <= 10
