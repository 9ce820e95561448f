-- Cases with their crime label, inner join on the crime code.
SELECT f.case_id, f.crime_id, c.crime_desc FROM incidents f JOIN crime_codes c ON f.crime_id = c.crime_id
