-- The six history blocks over the last 12 and 24 months, side by side.
WITH span(months, days) AS (VALUES (12, 365), (24, 730)),
prev AS (
    SELECT SK_ID_CURR, months, count(*) AS prev_count,
           count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved_count,
           avg(AMT_CREDIT) AS avg_prev_credit, max(AMT_CREDIT) AS max_prev_credit,
           avg(CNT_PAYMENT) AS avg_term, max(DAYS_DECISION) AS most_recent_prev_days,
           sum(AMT_DOWN_PAYMENT) AS total_down_payment, avg(AMT_ANNUITY) AS avg_annuity
    FROM previous_application JOIN span ON DAYS_DECISION >= -days GROUP BY SK_ID_CURR, months
),
bur AS (
    SELECT SK_ID_CURR, months, count(*) AS bureau_loans,
           count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_loans,
           avg(AMT_CREDIT_SUM) AS avg_credit_amount, max(AMT_CREDIT_MAX_OVERDUE) AS max_overdue,
           avg(DAYS_CREDIT) AS avg_days_since_credit, sum(AMT_CREDIT_SUM_DEBT) AS total_debt
    FROM bureau JOIN span ON DAYS_CREDIT >= -days GROUP BY SK_ID_CURR, months
),
bb AS (
    SELECT b.SK_ID_CURR, months, count(*) AS bureau_months,
           count(*) FILTER (WHERE x.STATUS = 'C') AS closed_months,
           count(*) FILTER (WHERE x.STATUS IN ('1', '2', '3', '4', '5')) AS overdue_months,
           (count(*) FILTER (WHERE x.STATUS IN ('1', '2', '3', '4', '5')))::DOUBLE / count(*) AS overdue_ratio
    FROM bureau_balance x JOIN bureau b ON b.SK_ID_BUREAU = x.SK_ID_BUREAU
    JOIN span ON x.MONTHS_BALANCE >= -months GROUP BY b.SK_ID_CURR, months
),
cc AS (
    SELECT SK_ID_CURR, months, count(*) AS cc_months, avg(AMT_BALANCE) AS avg_cc_balance,
           max(AMT_CREDIT_LIMIT_ACTUAL) AS max_limit,
           avg(AMT_DRAWINGS_CURRENT / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0)) AS avg_utilization,
           avg(AMT_PAYMENT_TOTAL_CURRENT) AS avg_payment
    FROM credit_card_balance JOIN span ON MONTHS_BALANCE >= -months GROUP BY SK_ID_CURR, months
),
inst AS (
    SELECT SK_ID_CURR, months, count(*) AS installments_count, avg(AMT_INSTALMENT) AS avg_inst_amount,
           sum(AMT_PAYMENT) AS total_paid, avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late,
           count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS late_count
    FROM installments_payments JOIN span ON DAYS_INSTALMENT >= -days GROUP BY SK_ID_CURR, months
),
pos AS (
    SELECT SK_ID_CURR, months, count(*) AS pos_months, count(*) FILTER (WHERE SK_DPD > 0) AS pos_overdue_months,
           avg(MONTHS_BALANCE) AS avg_pos_months
    FROM pos_cash_balance JOIN span ON MONTHS_BALANCE >= -months GROUP BY SK_ID_CURR, months
)
SELECT SK_ID_CURR, months,
       prev_count, approved_count, avg_prev_credit, max_prev_credit, avg_term, most_recent_prev_days,
       total_down_payment, avg_annuity,
       bureau_loans, active_loans, avg_credit_amount, max_overdue, avg_days_since_credit, total_debt,
       bureau_months, closed_months, overdue_months, overdue_ratio,
       cc_months, avg_cc_balance, max_limit, avg_utilization, avg_payment,
       installments_count, avg_inst_amount, total_paid, avg_days_late, late_count,
       pos_months, pos_overdue_months, avg_pos_months
FROM prev
FULL JOIN bur USING (SK_ID_CURR, months)
FULL JOIN bb USING (SK_ID_CURR, months)
FULL JOIN cc USING (SK_ID_CURR, months)
FULL JOIN inst USING (SK_ID_CURR, months)
FULL JOIN pos USING (SK_ID_CURR, months)
