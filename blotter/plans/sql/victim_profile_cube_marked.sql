-- The victim cube with a grouping marker: descent 4, sex 2, age 1.
SELECT d.descent AS "Descent", f.victim_sex AS "Sex", f.victim_age AS "Age",
       CAST(grouping(d.descent, f.victim_sex, f.victim_age) AS BIGINT) AS "grouping",
       count(f.crime_id) AS "NumberOfCrimes"
FROM incidents f JOIN descents d ON f.victim_descent_id = d.descent_id
GROUP BY CUBE (d.descent, f.victim_sex, f.victim_age)
HAVING count(*) > 0
