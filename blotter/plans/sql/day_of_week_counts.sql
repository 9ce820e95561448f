-- Cases per area label and ISO weekday of occurrence.
SELECT a.area AS "Area", CAST(isodow(f.date_occured) AS INTEGER) AS weekday, count(*) AS cases
FROM incidents f JOIN areas a ON f.area_id = a.area_id
WHERE f.date_occured IS NOT NULL
GROUP BY 1, 2
