-- Uniqueness of the id each table is keyed by.
SELECT 'application_train.SK_ID_CURR' AS key_name, count(*) AS "rows", count(*) - count(SK_ID_CURR) AS null_rows,
       count(DISTINCT SK_ID_CURR) AS distinct_keys,
       (SELECT count(*) FROM (SELECT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) > 1)) AS repeated_keys
FROM application_train
UNION ALL
SELECT 'application_test.SK_ID_CURR' AS key_name, count(*) AS "rows", count(*) - count(SK_ID_CURR) AS null_rows,
       count(DISTINCT SK_ID_CURR) AS distinct_keys,
       (SELECT count(*) FROM (SELECT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) > 1)) AS repeated_keys
FROM application_test
UNION ALL
SELECT 'previous_application.SK_ID_PREV' AS key_name, count(*) AS "rows", count(*) - count(SK_ID_PREV) AS null_rows,
       count(DISTINCT SK_ID_PREV) AS distinct_keys,
       (SELECT count(*) FROM (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV HAVING count(*) > 1)) AS repeated_keys
FROM previous_application
UNION ALL
SELECT 'bureau.SK_ID_BUREAU' AS key_name, count(*) AS "rows", count(*) - count(SK_ID_BUREAU) AS null_rows,
       count(DISTINCT SK_ID_BUREAU) AS distinct_keys,
       (SELECT count(*) FROM (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU HAVING count(*) > 1)) AS repeated_keys
FROM bureau
UNION ALL
SELECT 'columns_description.ROW_NUM' AS key_name, count(*) AS "rows", count(*) - count(ROW_NUM) AS null_rows,
       count(DISTINCT ROW_NUM) AS distinct_keys,
       (SELECT count(*) FROM (SELECT ROW_NUM FROM columns_description WHERE ROW_NUM IS NOT NULL GROUP BY ROW_NUM HAVING count(*) > 1)) AS repeated_keys
FROM columns_description
