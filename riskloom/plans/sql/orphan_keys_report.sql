-- History rows whose key has no parent row, per relation.
SELECT 'bureau_balance.SK_ID_BUREAU' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_BUREAU NOT IN (SELECT k FROM (SELECT SK_ID_BUREAU AS k FROM bureau) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_BUREAU) FILTER (WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_BUREAU NOT IN (SELECT k FROM (SELECT SK_ID_BUREAU AS k FROM bureau) WHERE k IS NOT NULL)) AS orphan_keys
FROM bureau_balance
UNION ALL
SELECT 'credit_card_balance.SK_ID_PREV' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) WHERE k IS NOT NULL)) AS orphan_keys
FROM credit_card_balance
UNION ALL
SELECT 'installments_payments.SK_ID_PREV' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) WHERE k IS NOT NULL)) AS orphan_keys
FROM installments_payments
UNION ALL
SELECT 'pos_cash_balance.SK_ID_PREV' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV IS NOT NULL AND SK_ID_PREV NOT IN (SELECT k FROM (SELECT SK_ID_PREV AS k FROM previous_application) WHERE k IS NOT NULL)) AS orphan_keys
FROM pos_cash_balance
UNION ALL
SELECT 'previous_application.SK_ID_CURR' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_keys
FROM previous_application
UNION ALL
SELECT 'bureau.SK_ID_CURR' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_keys
FROM bureau
UNION ALL
SELECT 'credit_card_balance.SK_ID_CURR' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_keys
FROM credit_card_balance
UNION ALL
SELECT 'installments_payments.SK_ID_CURR' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_keys
FROM installments_payments
UNION ALL
SELECT 'pos_cash_balance.SK_ID_CURR' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR IS NOT NULL AND SK_ID_CURR NOT IN (SELECT k FROM (SELECT SK_ID_CURR AS k FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test) WHERE k IS NOT NULL)) AS orphan_keys
FROM pos_cash_balance
