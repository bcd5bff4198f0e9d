-- Count, mean, sample deviation, extremes and interpolated quartiles of every numeric raw column.
WITH application_train_numeric AS (
    SELECT 'application_train' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE FROM application_train) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
application_test_numeric AS (
    SELECT 'application_test' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE FROM application_test) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
previous_application_numeric AS (
    SELECT 'previous_application' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_YIELD_GROUP))::DOUBLE FROM previous_application) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
bureau_numeric AS (
    SELECT 'bureau' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE))::DOUBLE FROM bureau) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
bureau_balance_numeric AS (
    SELECT 'bureau_balance' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (STATUS))::DOUBLE FROM bureau_balance) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
credit_card_balance_numeric AS (
    SELECT 'credit_card_balance' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_STATUS))::DOUBLE FROM credit_card_balance) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
installments_payments_numeric AS (
    SELECT 'installments_payments' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM installments_payments) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
pos_cash_balance_numeric AS (
    SELECT 'pos_cash_balance' AS "table", "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_STATUS))::DOUBLE FROM pos_cash_balance) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
),
raw_long AS (
    SELECT * FROM application_train_numeric
    UNION ALL SELECT * FROM application_test_numeric
    UNION ALL SELECT * FROM previous_application_numeric
    UNION ALL SELECT * FROM bureau_numeric
    UNION ALL SELECT * FROM bureau_balance_numeric
    UNION ALL SELECT * FROM credit_card_balance_numeric
    UNION ALL SELECT * FROM installments_payments_numeric
    UNION ALL SELECT * FROM pos_cash_balance_numeric
)
SELECT "table", "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM raw_long
GROUP BY "table", "column"
