-- Non-null crime labels counted per crime label.
SELECT c.crime_desc, count(c.crime_desc) AS n FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id GROUP BY 1
