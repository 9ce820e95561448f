-- The default analyst statement: cases and arrests per area and year of occurrence.
SELECT a.area AS "Area", CAST(year(c.date_occured) AS INTEGER) AS "Year", count(*) AS cases,
       count(*) FILTER (WHERE c.case_status_id IN ('AR', 'JR')) AS arrests
FROM incidents c JOIN areas a ON c.area_id = a.area_id
WHERE c.date_occured IS NOT NULL
GROUP BY 1, 2
