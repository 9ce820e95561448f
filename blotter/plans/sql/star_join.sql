-- Cases with area and premise labels; both lookups must match.
SELECT f.case_id, f.area_id, f.premis_id, a.area, p.premis_desc
FROM incidents f JOIN areas a ON f.area_id = a.area_id JOIN premises p ON f.premis_id = p.premis_id
