-- Per area label: cases, cases filed with an arrest status (AR, JR exactly), and the rate.
SELECT a.area AS "Area", count(*) AS cases,
       count(*) FILTER (WHERE f.case_status_id IN ('AR', 'JR')) AS arrests,
       count(*) FILTER (WHERE f.case_status_id IN ('AR', 'JR')) / count(*) AS arrest_rate
FROM incidents f JOIN areas a ON f.area_id = a.area_id
GROUP BY 1
