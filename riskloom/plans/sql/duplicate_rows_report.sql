-- Rows, distinct rows and repeated rows per raw table.
SELECT 'application_train' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS repeated_rows
FROM application_train
UNION ALL
SELECT 'application_test' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS repeated_rows
FROM application_test
UNION ALL
SELECT 'previous_application' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)) AS repeated_rows
FROM previous_application
UNION ALL
SELECT 'bureau' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)) AS repeated_rows
FROM bureau
UNION ALL
SELECT 'bureau_balance' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)) AS repeated_rows
FROM bureau_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)) AS repeated_rows
FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)) AS repeated_rows
FROM installments_payments
UNION ALL
SELECT 'pos_cash_balance' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)) AS repeated_rows
FROM pos_cash_balance
UNION ALL
SELECT 'columns_description' AS "table", count(*) AS "rows", (SELECT count(*) FROM (SELECT DISTINCT * FROM columns_description)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM columns_description)) AS repeated_rows
FROM columns_description
