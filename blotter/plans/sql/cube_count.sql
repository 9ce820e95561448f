-- Cube over descent label, sex and age counting the fact's crime_id.
SELECT d.descent AS "Descent", f.victim_sex AS "Sex", f.victim_age AS "Age",
       count(f.crime_id) AS "NumberOfCrimes"
FROM incidents f JOIN descents d ON f.victim_descent_id = d.descent_id
GROUP BY CUBE (d.descent, f.victim_sex, f.victim_age)
HAVING count(*) > 0
