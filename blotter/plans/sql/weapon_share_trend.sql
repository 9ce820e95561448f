-- Each weapon label's share of a year's cases with a recorded weapon, without gaps.
WITH armed AS (
  SELECT CAST(year(date_occured) AS INTEGER) AS "Year", weapon_id, weapon AS "Weapon"
  FROM incidents LEFT JOIN weapons ON "Weapon_used_id" = weapon_id
  WHERE date_occured IS NOT NULL AND "Weapon_used_id" IS NOT NULL
), totals AS (
  SELECT "Year", count(*) AS total FROM armed GROUP BY "Year"
), labels AS (
  SELECT DISTINCT "Weapon" FROM armed WHERE weapon_id IS NOT NULL
)
SELECT l."Weapon", t."Year", count(a.weapon_id) AS cases, count(a.weapon_id) / any_value(t.total) AS share
FROM labels l CROSS JOIN totals t
LEFT JOIN armed a ON a."Weapon" IS NOT DISTINCT FROM l."Weapon" AND a."Year" = t."Year"
GROUP BY l."Weapon", t."Year"
