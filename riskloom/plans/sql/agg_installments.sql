-- Repayment behaviour per client.
SELECT SK_ID_CURR,
       count(*) AS installments_count,
       avg(AMT_INSTALMENT) AS avg_inst_amount,
       sum(AMT_PAYMENT) AS total_paid,
       avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late,
       count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS late_count
FROM installments_payments
GROUP BY SK_ID_CURR
