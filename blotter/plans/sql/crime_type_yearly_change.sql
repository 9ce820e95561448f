-- Per crime label and every year of the global span: cases, previous year's cases, change.
WITH c AS (
  SELECT cc.crime_desc AS "Crime", CAST(year(f.date_occured) AS INTEGER) AS "Year", count(*) AS cases
  FROM incidents f JOIN crime_codes cc ON f.crime_id = cc.crime_id
  WHERE f.date_occured IS NOT NULL GROUP BY 1, 2
), y AS (SELECT unnest(range(min("Year"), max("Year") + 1)) AS "Year" FROM c),
l AS (SELECT DISTINCT "Crime" FROM c),
f AS (
  SELECT l."Crime", CAST(y."Year" AS INTEGER) AS "Year", coalesce(c.cases, 0) AS cases
  FROM l, y LEFT JOIN c ON c."Crime" IS NOT DISTINCT FROM l."Crime" AND c."Year" = y."Year"
)
SELECT "Crime", "Year", CAST(cases AS BIGINT) AS cases,
       CAST(coalesce(lag(cases) OVER (PARTITION BY "Crime" ORDER BY "Year"), 0) AS BIGINT) AS prev_cases,
       CAST(cases - coalesce(lag(cases) OVER (PARTITION BY "Crime" ORDER BY "Year"), 0) AS BIGINT) AS change
FROM f
