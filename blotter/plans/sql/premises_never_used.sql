-- Premise codes that no case uses.
SELECT premis_id, premis_desc FROM premises p
WHERE NOT EXISTS (SELECT 1 FROM incidents f WHERE f.premis_id = p.premis_id)
