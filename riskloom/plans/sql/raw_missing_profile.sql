-- Missing share of every column of every raw table (null, or NaN in floating columns).
WITH application_train_long AS (
    SELECT 'application_train' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
application_test_long AS (
    SELECT 'application_test' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM application_test) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
previous_application_long AS (
    SELECT 'previous_application' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
bureau_long AS (
    SELECT 'bureau' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
bureau_balance_long AS (
    SELECT 'bureau_balance' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
credit_card_balance_long AS (
    SELECT 'credit_card_balance' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
installments_payments_long AS (
    SELECT 'installments_payments' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
pos_cash_balance_long AS (
    SELECT 'pos_cash_balance' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
columns_description_long AS (
    SELECT 'columns_description' AS "table", "column", v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM columns_description) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))
),
raw_long AS (
    SELECT * FROM application_train_long
    UNION ALL SELECT * FROM application_test_long
    UNION ALL SELECT * FROM previous_application_long
    UNION ALL SELECT * FROM bureau_long
    UNION ALL SELECT * FROM bureau_balance_long
    UNION ALL SELECT * FROM credit_card_balance_long
    UNION ALL SELECT * FROM installments_payments_long
    UNION ALL SELECT * FROM pos_cash_balance_long
    UNION ALL SELECT * FROM columns_description_long
)
SELECT "table", "column", (count(*) FILTER (WHERE v IS NULL OR v = 'nan')) * 100.0::DOUBLE / count(*) AS missing_pct
FROM raw_long
GROUP BY "table", "column"
HAVING count(*) FILTER (WHERE v IS NULL OR v = 'nan') > 0
