-- Cosine similarity of crime-code count vectors for every pair of area labels.
WITH v AS (
  SELECT a.area AS "Area", f.crime_id, count(*) AS n FROM incidents f JOIN areas a ON f.area_id = a.area_id
  WHERE f.crime_id IS NOT NULL GROUP BY 1, 2
), nrm AS (SELECT "Area", sqrt(sum(n * n)) AS norm FROM v GROUP BY 1),
dots AS (
  SELECT x."Area" AS a, y."Area" AS b, sum(x.n * y.n) AS dot FROM v x JOIN v y ON x.crime_id = y.crime_id AND x."Area" < y."Area" GROUP BY 1, 2
)
SELECT p."Area" AS "Area_a", q."Area" AS "Area_b", coalesce(d.dot, 0) / (p.norm * q.norm) AS cosine
FROM nrm p JOIN nrm q ON p."Area" < q."Area" LEFT JOIN dots d ON d.a = p."Area" AND d.b = q."Area"
