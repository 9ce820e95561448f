-- Cases with their status label, inner join on the status code.
SELECT f.case_id, f.case_status_id, s.status_desc FROM incidents f JOIN case_statuses s ON f.case_status_id = s.status_id
