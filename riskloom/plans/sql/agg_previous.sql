-- Earlier applications summarised per client.
SELECT SK_ID_CURR,
       count(*) AS prev_count,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved_count,
       avg(AMT_CREDIT) AS avg_prev_credit,
       max(AMT_CREDIT) AS max_prev_credit,
       avg(CNT_PAYMENT) AS avg_term,
       max(DAYS_DECISION) AS most_recent_prev_days,
       sum(AMT_DOWN_PAYMENT) AS total_down_payment,
       avg(AMT_ANNUITY) AS avg_annuity
FROM previous_application
GROUP BY SK_ID_CURR
