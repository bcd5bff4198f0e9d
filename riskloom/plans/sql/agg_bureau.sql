-- Bureau loans summarised per client.
SELECT SK_ID_CURR,
       count(*) AS bureau_loans,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_loans,
       avg(AMT_CREDIT_SUM) AS avg_credit_amount,
       max(AMT_CREDIT_MAX_OVERDUE) AS max_overdue,
       avg(DAYS_CREDIT) AS avg_days_since_credit,
       sum(AMT_CREDIT_SUM_DEBT) AS total_debt
FROM bureau
GROUP BY SK_ID_CURR
