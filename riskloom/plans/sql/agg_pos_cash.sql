-- Point-of-sale and cash loan months per client.
SELECT SK_ID_CURR,
       count(*) AS pos_months,
       count(*) FILTER (WHERE SK_DPD > 0) AS pos_overdue_months,
       avg(MONTHS_BALANCE) AS avg_pos_months
FROM pos_cash_balance
GROUP BY SK_ID_CURR
