-- Cases in series: same area, crime and premise on days at most one apart, chained.
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC) AS rn FROM incidents)
  WHERE rn = 1 AND area_id IS NOT NULL AND crime_id IS NOT NULL AND premis_id IS NOT NULL AND date_occured IS NOT NULL
), d AS (
  SELECT area_id, crime_id, premis_id, date_occured, count(*) AS n, min(case_id) AS first_case FROM v GROUP BY 1, 2, 3, 4
), s AS (
  SELECT *, CASE WHEN date_diff('day', lag(date_occured) OVER w, date_occured) <= 1 THEN 0 ELSE 1 END AS start
  FROM d WINDOW w AS (PARTITION BY area_id, crime_id, premis_id ORDER BY date_occured)
), i AS (
  SELECT *, sum(start) OVER (PARTITION BY area_id, crime_id, premis_id ORDER BY date_occured ROWS UNBOUNDED PRECEDING) AS island FROM s
), g AS (
  SELECT area_id, crime_id, premis_id, island, min(first_case) AS series_id, sum(n) AS series_size,
         min(date_occured) AS first_date, max(date_occured) AS last_date
  FROM i GROUP BY 1, 2, 3, 4 HAVING sum(n) >= 2
)
SELECT v.case_id, g.series_id, CAST(g.series_size AS BIGINT) AS series_size, g.first_date, g.last_date
FROM v JOIN i USING (area_id, crime_id, premis_id, date_occured) JOIN g USING (area_id, crime_id, premis_id, island)
