-- Cases per sex code and ten-year age band.
SELECT victim_sex AS "Sex", CAST(floor(victim_age / 10) * 10 AS INTEGER) AS band_start, count(*) AS cases
FROM incidents GROUP BY 1, 2
