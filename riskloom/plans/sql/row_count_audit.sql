-- Stored rows of the nine raw tables and of the feature table.
SELECT 'application_train' AS "table", count(*) AS "rows" FROM application_train
UNION ALL SELECT 'application_test', count(*) FROM application_test
UNION ALL SELECT 'previous_application', count(*) FROM previous_application
UNION ALL SELECT 'bureau', count(*) FROM bureau
UNION ALL SELECT 'bureau_balance', count(*) FROM bureau_balance
UNION ALL SELECT 'credit_card_balance', count(*) FROM credit_card_balance
UNION ALL SELECT 'installments_payments', count(*) FROM installments_payments
UNION ALL SELECT 'pos_cash_balance', count(*) FROM pos_cash_balance
UNION ALL SELECT 'columns_description', count(*) FROM columns_description
UNION ALL SELECT 'master_features', (SELECT count(*) FROM application_train) + (SELECT count(*) FROM application_test)
