-- Every application row with the thirteen zero-filled history features.
WITH {client_history_blocks}
SELECT f.SK_ID_CURR, f.TARGET,
       coalesce(prev.prev_count, 0) AS prev_count,
       coalesce(prev.approved_count, 0) AS approved_count,
       coalesce(prev.avg_prev_credit, 0) AS avg_prev_credit,
       coalesce(bur.bureau_loans, 0) AS bureau_loans,
       coalesce(bur.active_loans, 0) AS active_loans,
       coalesce(bur.avg_credit_amount, 0) AS avg_credit_amount,
       coalesce(bb.bureau_months, 0) AS bureau_months,
       coalesce(bb.overdue_ratio, 0) AS bureau_overdue_ratio,
       coalesce(cc.avg_cc_balance, 0) AS avg_cc_balance,
       coalesce(cc.avg_utilization, 0) AS avg_cc_utilization,
       coalesce(inst.avg_days_late, 0) AS avg_days_late,
       coalesce(inst.late_count, 0) AS late_count,
       coalesce(pos.pos_overdue_months, 0) AS pos_overdue_months
FROM fact f
LEFT JOIN prev USING (SK_ID_CURR)
LEFT JOIN bur USING (SK_ID_CURR)
LEFT JOIN bb USING (SK_ID_CURR)
LEFT JOIN cc USING (SK_ID_CURR)
LEFT JOIN inst USING (SK_ID_CURR)
LEFT JOIN pos USING (SK_ID_CURR)
