-- Card use per client.
SELECT SK_ID_CURR,
       count(*) AS cc_months,
       avg(AMT_BALANCE) AS avg_cc_balance,
       max(AMT_CREDIT_LIMIT_ACTUAL) AS max_limit,
       avg(AMT_DRAWINGS_CURRENT / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0)) AS avg_utilization,
       avg(AMT_PAYMENT_TOTAL_CURRENT) AS avg_payment
FROM credit_card_balance
GROUP BY SK_ID_CURR
