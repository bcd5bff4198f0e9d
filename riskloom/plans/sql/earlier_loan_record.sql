WITH instalment AS (
    SELECT SK_ID_PREV, max(AMT_INSTALMENT) AS due, sum(coalesce(AMT_PAYMENT, 0)) AS paid,
           max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS late
    FROM installments_payments
    GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT
),
repaid AS (
    SELECT SK_ID_PREV, count(*) AS instalments, sum(due) AS total_due, sum(paid) AS total_paid,
           count(*) FILTER (due - paid > 0.005) AS short_instalments, max(late) AS worst_days_late
    FROM instalment GROUP BY SK_ID_PREV
),
balances AS (
    SELECT SK_ID_PREV, count(DISTINCT MONTHS_BALANCE) AS balance_months, max(SK_DPD) AS worst_dpd,
           count(*) FILTER (NAME_CONTRACT_STATUS = 'Completed') > 0 AS completed
    FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, NAME_CONTRACT_STATUS FROM pos_cash_balance
          UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD, NAME_CONTRACT_STATUS FROM credit_card_balance)
    GROUP BY SK_ID_PREV
)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, coalesce(instalments, 0), coalesce(total_due, 0), coalesce(total_paid, 0),
       coalesce(short_instalments, 0), worst_days_late, coalesce(balance_months, 0), worst_dpd, coalesce(completed, false)
FROM previous_application p LEFT JOIN repaid USING (SK_ID_PREV) LEFT JOIN balances USING (SK_ID_PREV)
