-- Whether each column of each data table is described in the column dictionary.
SELECT c.table_name AS "table", c.column_name AS "column",
       EXISTS (SELECT 1 FROM columns_description d
               WHERE d.SOURCE_TABLE = c.table_name || '.csv' AND d.COLUMN_NAME = c.column_name) AS documented
FROM information_schema.columns c
WHERE c.table_name IN ('application_train', 'application_test', 'previous_application', 'bureau', 'bureau_balance',
                       'credit_card_balance', 'installments_payments', 'pos_cash_balance')
