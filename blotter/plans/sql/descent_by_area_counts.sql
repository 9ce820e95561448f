-- Cases per area label and descent label, exact code matches.
SELECT a.area AS "Area", d.descent AS "Descent", count(*) AS cases
FROM incidents f JOIN areas a ON f.area_id = a.area_id JOIN descents d ON f.victim_descent_id = d.descent_id
GROUP BY 1, 2
