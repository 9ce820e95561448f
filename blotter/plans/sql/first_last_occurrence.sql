-- Per crime label: cases, first and last day of occurrence.
SELECT c.crime_desc AS "Crime", count(*) AS cases, min(f.date_occured) AS first_date, max(f.date_occured) AS last_date
FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id
GROUP BY 1
