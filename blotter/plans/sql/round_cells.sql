-- Mean victim age per area, rounded half to even.
SELECT area_id, CAST(round_even(avg(victim_age), 0) AS BIGINT) AS mean_age FROM incidents GROUP BY 1
