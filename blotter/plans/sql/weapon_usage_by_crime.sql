-- Cases per crime label and weapon label, both lookups matched.
SELECT c.crime_desc AS "Crime", w.weapon AS "Weapon", count(*) AS cases
FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id JOIN weapons w ON f."Weapon_used_id" = w.weapon_id
GROUP BY 1, 2
