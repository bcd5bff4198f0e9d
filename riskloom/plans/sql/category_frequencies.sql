-- Rows per exact value (null included) of every string column of the data tables.
SELECT 'application_train' AS "table", "column", value, count(*) AS n
FROM (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE FROM application_train) UNPIVOT INCLUDE NULLS (value FOR "column" IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))
GROUP BY "column", value
UNION ALL
SELECT 'application_test' AS "table", "column", value, count(*) AS n
FROM (SELECT NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE FROM application_test) UNPIVOT INCLUDE NULLS (value FOR "column" IN (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))
GROUP BY "column", value
UNION ALL
SELECT 'previous_application' AS "table", "column", value, count(*) AS n
FROM (SELECT NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_YIELD_GROUP FROM previous_application) UNPIVOT INCLUDE NULLS (value FOR "column" IN (NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_YIELD_GROUP))
GROUP BY "column", value
UNION ALL
SELECT 'bureau' AS "table", "column", value, count(*) AS n
FROM (SELECT CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE FROM bureau) UNPIVOT INCLUDE NULLS (value FOR "column" IN (CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE))
GROUP BY "column", value
UNION ALL
SELECT 'bureau_balance' AS "table", "column", value, count(*) AS n
FROM (SELECT STATUS FROM bureau_balance) UNPIVOT INCLUDE NULLS (value FOR "column" IN (STATUS))
GROUP BY "column", value
UNION ALL
SELECT 'credit_card_balance' AS "table", "column", value, count(*) AS n
FROM (SELECT NAME_CONTRACT_STATUS FROM credit_card_balance) UNPIVOT INCLUDE NULLS (value FOR "column" IN (NAME_CONTRACT_STATUS))
GROUP BY "column", value
UNION ALL
SELECT 'pos_cash_balance' AS "table", "column", value, count(*) AS n
FROM (SELECT NAME_CONTRACT_STATUS FROM pos_cash_balance) UNPIVOT INCLUDE NULLS (value FOR "column" IN (NAME_CONTRACT_STATUS))
GROUP BY "column", value
