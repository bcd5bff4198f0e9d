-- Applications per dataset with history of each kind.
WITH fact AS (
    SELECT SK_ID_CURR, 'train' AS dataset FROM application_train
    UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test
),
blocks AS (
    SELECT 'previous' AS block, SK_ID_CURR FROM previous_application
    UNION SELECT 'bureau', SK_ID_CURR FROM bureau
    UNION SELECT 'bureau_balance', SK_ID_CURR FROM bureau WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau_balance)
    UNION SELECT 'credit_card', SK_ID_CURR FROM credit_card_balance
    UNION SELECT 'installments', SK_ID_CURR FROM installments_payments
    UNION SELECT 'pos_cash', SK_ID_CURR FROM pos_cash_balance
),
names AS (SELECT * FROM (VALUES ('previous'), ('bureau'), ('bureau_balance'), ('credit_card'), ('installments'), ('pos_cash')) v(block))
SELECT f.dataset, n.block, count(*) AS applications, count(b.SK_ID_CURR) AS with_history,
       count(b.SK_ID_CURR) / count(*) AS share
FROM fact f CROSS JOIN names n
LEFT JOIN blocks b ON b.block = n.block AND b.SK_ID_CURR = f.SK_ID_CURR
GROUP BY f.dataset, n.block
