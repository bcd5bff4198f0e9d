-- The six per-client history blocks (shared by the feature-table queries).
prev AS (
    SELECT SK_ID_CURR, count(*) AS prev_count,
           count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS approved_count,
           avg(AMT_CREDIT) AS avg_prev_credit, max(AMT_CREDIT) AS max_prev_credit,
           avg(CNT_PAYMENT) AS avg_term, max(DAYS_DECISION) AS most_recent_prev_days,
           sum(AMT_DOWN_PAYMENT) AS total_down_payment, avg(AMT_ANNUITY) AS avg_annuity
    FROM previous_application GROUP BY SK_ID_CURR
),
bur AS (
    SELECT SK_ID_CURR, count(*) AS bureau_loans,
           count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS active_loans,
           avg(AMT_CREDIT_SUM) AS avg_credit_amount, max(AMT_CREDIT_MAX_OVERDUE) AS max_overdue,
           avg(DAYS_CREDIT) AS avg_days_since_credit, sum(AMT_CREDIT_SUM_DEBT) AS total_debt
    FROM bureau GROUP BY SK_ID_CURR
),
bb AS (
    SELECT b.SK_ID_CURR, count(*) AS bureau_months,
           count(*) FILTER (WHERE x.STATUS = 'C') AS closed_months,
           count(*) FILTER (WHERE x.STATUS IN ('1', '2', '3', '4', '5')) AS overdue_months,
           (count(*) FILTER (WHERE x.STATUS IN ('1', '2', '3', '4', '5')))::DOUBLE / count(*) AS overdue_ratio
    FROM bureau_balance x JOIN bureau b ON b.SK_ID_BUREAU = x.SK_ID_BUREAU GROUP BY b.SK_ID_CURR
),
cc AS (
    SELECT SK_ID_CURR, count(*) AS cc_months, avg(AMT_BALANCE) AS avg_cc_balance,
           max(AMT_CREDIT_LIMIT_ACTUAL) AS max_limit,
           avg(AMT_DRAWINGS_CURRENT / NULLIF(AMT_CREDIT_LIMIT_ACTUAL, 0)) AS avg_utilization,
           avg(AMT_PAYMENT_TOTAL_CURRENT) AS avg_payment
    FROM credit_card_balance GROUP BY SK_ID_CURR
),
inst AS (
    SELECT SK_ID_CURR, count(*) AS installments_count, avg(AMT_INSTALMENT) AS avg_inst_amount,
           sum(AMT_PAYMENT) AS total_paid, avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS avg_days_late,
           count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0) AS late_count
    FROM installments_payments GROUP BY SK_ID_CURR
),
pos AS (
    SELECT SK_ID_CURR, count(*) AS pos_months, count(*) FILTER (WHERE SK_DPD > 0) AS pos_overdue_months,
           avg(MONTHS_BALANCE) AS avg_pos_months
    FROM pos_cash_balance GROUP BY SK_ID_CURR
),
fact AS (
    SELECT *, 'train' AS dataset FROM application_train
    UNION ALL BY NAME
    SELECT *, 'test' AS dataset FROM application_test
)
