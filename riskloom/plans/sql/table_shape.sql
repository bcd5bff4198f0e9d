-- Rows and columns of the feature table (application columns plus thirteen features).
SELECT (SELECT count(*) FROM application_train) + (SELECT count(*) FROM application_test) AS "rows",
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'application_train') + 13 AS "columns"
