-- Every application row with all thirty-one history features, nulls kept.
WITH {client_history_blocks}
SELECT f.SK_ID_CURR, f.dataset,
       prev_count, approved_count, avg_prev_credit, max_prev_credit, avg_term, most_recent_prev_days,
       total_down_payment, avg_annuity,
       bureau_loans, active_loans, avg_credit_amount, max_overdue, avg_days_since_credit, total_debt,
       bureau_months, closed_months, overdue_months, overdue_ratio,
       cc_months, avg_cc_balance, max_limit, avg_utilization, avg_payment,
       installments_count, avg_inst_amount, total_paid, avg_days_late, late_count,
       pos_months, pos_overdue_months, avg_pos_months
FROM fact f
LEFT JOIN prev USING (SK_ID_CURR)
LEFT JOIN bur USING (SK_ID_CURR)
LEFT JOIN bb USING (SK_ID_CURR)
LEFT JOIN cc USING (SK_ID_CURR)
LEFT JOIN inst USING (SK_ID_CURR)
LEFT JOIN pos USING (SK_ID_CURR)
