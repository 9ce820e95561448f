-- Per crime label: cases, cases with a weapon recorded, and the rate.
SELECT c.crime_desc AS "Crime", count(*) AS cases, count(f."Weapon_used_id") AS with_weapon,
       count(f."Weapon_used_id") / count(*) AS rate
FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id
GROUP BY 1
