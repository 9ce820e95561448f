-- Per crime label, cases by sex code F, M, X and all others.
SELECT c.crime_desc AS "Crime",
       count(*) FILTER (WHERE victim_sex = 'F') AS "F",
       count(*) FILTER (WHERE victim_sex = 'M') AS "M",
       count(*) FILTER (WHERE victim_sex = 'X') AS "X",
       count(*) FILTER (WHERE victim_sex IS NULL OR victim_sex NOT IN ('F', 'M', 'X')) AS other
FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id
GROUP BY 1
