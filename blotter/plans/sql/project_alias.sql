-- Selected columns under new names.
SELECT case_id AS "Case", victim_sex AS "Sex", victim_age AS "Age" FROM incidents
