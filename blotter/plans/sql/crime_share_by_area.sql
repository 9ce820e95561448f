-- Each crime label's share of the matched cases in its area.
SELECT a.area AS "Area", c.crime_desc AS "Crime", count(*) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY a.area) AS share
FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id JOIN areas a ON f.area_id = a.area_id
GROUP BY a.area, c.crime_desc
