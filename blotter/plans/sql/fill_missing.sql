-- Missing victim ages and weapons replaced by 0.
SELECT case_id, coalesce(victim_age, 0) AS victim_age, coalesce("Weapon_used_id", 0) AS "Weapon_used_id" FROM incidents
