-- Crime codes that no case uses.
SELECT crime_id, crime_desc FROM crime_codes c
WHERE NOT EXISTS (SELECT 1 FROM incidents f WHERE f.crime_id = c.crime_id)
