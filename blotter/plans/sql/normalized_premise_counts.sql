-- Cases per cleaned premise label (composed Unicode, trimmed, spaces collapsed, upper case).
SELECT upper(trim(regexp_replace(nfc_normalize(p.premis_desc), '\s+', ' ', 'g'))) AS "Premise",
       count(*) AS cases, count(DISTINCT p.premis_id) AS codes
FROM incidents f JOIN premises p ON f.premis_id = p.premis_id
GROUP BY 1
