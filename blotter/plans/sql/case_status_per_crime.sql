-- Cases per crime label and status label; the status label is counted.
SELECT c.crime_desc AS "Crime", s.status_desc AS "CaseStatus", count(s.status_desc) AS "NumberOfCrimes"
FROM incidents f
JOIN crime_codes c ON f.crime_id = c.crime_id
JOIN case_statuses s ON f.case_status_id = s.status_id
GROUP BY c.crime_desc, s.status_desc
