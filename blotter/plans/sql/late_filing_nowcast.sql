-- Monthly cases as filed before July 2024 and as expected, by development factors per filing lag.
WITH r AS (
  SELECT year(date_occured) * 12 + month(date_occured) - 1 AS m, year(filed_at) * 12 + month(filed_at) - 1 AS f
  FROM (SELECT date_occured, reported_at AT TIME ZONE 'UTC' AS filed_at FROM incidents)
  WHERE date_occured IS NOT NULL AND filed_at < TIMESTAMP '2024-07-01'
), months AS (
  SELECT unnest(generate_series((SELECT min(f) FROM r), 2024 * 12 + 5)) AS m
), aged AS (
  SELECT m, 2024 * 12 + 5 - m AS age FROM months
), lags AS (
  SELECT unnest(generate_series(0, (SELECT max(age) FROM aged))) AS j
), c AS (
  SELECT a.m, a.age, l.j, count(r.m) FILTER (WHERE greatest(r.f - r.m, 0) <= l.j) AS n
  FROM aged a JOIN lags l ON l.j <= a.age LEFT JOIN r ON r.m = a.m GROUP BY ALL
), factors AS (
  SELECT x.j, CASE WHEN sum(y.n) = 0 THEN 1.0 ELSE sum(x.n) / sum(y.n) END AS f
  FROM c x JOIN c y ON y.m = x.m AND y.j = x.j - 1 GROUP BY x.j
)
SELECT CAST(m // 12 AS INTEGER) AS "Year", CAST(m % 12 + 1 AS INTEGER) AS "Month", n AS filed,
       n * coalesce((SELECT product(f) FROM factors WHERE factors.j > c.age), 1.0) AS expected
FROM c WHERE j = age
