-- Premise keys counted per area label and premise label.
SELECT a.area, p.premis_desc, count(p.premis_id) AS n
FROM incidents f JOIN premises p ON f.premis_id = p.premis_id JOIN areas a ON f.area_id = a.area_id GROUP BY 1, 2
