-- States the rule row by row: every decision looks at all earlier rows of its client.
WITH d AS (SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION FROM previous_application),
prev AS (
    SELECT d.SK_ID_PREV, count(*) AS prev_count, count(*) FILTER (h.NAME_CONTRACT_STATUS = 'Approved') AS approved_count,
           avg(h.AMT_CREDIT) AS avg_prev_credit
    FROM d JOIN previous_application h ON h.SK_ID_CURR = d.SK_ID_CURR AND h.DAYS_DECISION < d.DAYS_DECISION
    GROUP BY d.SK_ID_PREV
),
loans AS (
    SELECT d.SK_ID_PREV, count(*) AS bureau_loans, avg(h.AMT_CREDIT_SUM) AS avg_credit_amount,
           count(*) FILTER (h.DAYS_ENDDATE_FACT IS NULL OR h.DAYS_ENDDATE_FACT >= d.DAYS_DECISION) AS open_loans
    FROM d JOIN bureau h ON h.SK_ID_CURR = d.SK_ID_CURR AND h.DAYS_CREDIT < d.DAYS_DECISION
    GROUP BY d.SK_ID_PREV
),
payments AS (
    SELECT d.SK_ID_PREV, count(*) AS payments_count, avg(h.DAYS_ENTRY_PAYMENT - h.DAYS_INSTALMENT) AS avg_days_late,
           count(*) FILTER (h.DAYS_ENTRY_PAYMENT > h.DAYS_INSTALMENT) AS late_count
    FROM d JOIN installments_payments h ON h.SK_ID_CURR = d.SK_ID_CURR AND h.DAYS_ENTRY_PAYMENT < d.DAYS_DECISION
    GROUP BY d.SK_ID_PREV
)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, coalesce(prev_count, 0), coalesce(approved_count, 0), avg_prev_credit,
       coalesce(bureau_loans, 0), coalesce(open_loans, 0), avg_credit_amount,
       coalesce(payments_count, 0), avg_days_late, coalesce(late_count, 0)
FROM d LEFT JOIN prev USING (SK_ID_PREV) LEFT JOIN loans USING (SK_ID_PREV) LEFT JOIN payments USING (SK_ID_PREV)
