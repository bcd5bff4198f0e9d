-- Pearson correlation of every pair (a, b) of numeric feature-table columns, a at or
-- before b in table order, each over the rows where both are present.
WITH {numeric_long_rows},
ordinals AS (
    SELECT column_name AS "column", ordinal_position AS pos
    FROM information_schema.columns WHERE table_name = 'application_train'
    UNION ALL
    SELECT * FROM (VALUES ('prev_count', 1001), ('approved_count', 1002), ('avg_prev_credit', 1003),
                          ('bureau_loans', 1004), ('active_loans', 1005), ('avg_credit_amount', 1006),
                          ('bureau_months', 1007), ('bureau_overdue_ratio', 1008), ('avg_cc_balance', 1009),
                          ('avg_cc_utilization', 1010), ('avg_days_late', 1011), ('late_count', 1012),
                          ('pos_overdue_months', 1013)) v("column", pos)
),
cols AS (SELECT DISTINCT n."column", o.pos FROM numbered_long n JOIN ordinals o USING ("column")),
pairs AS (
    SELECT l1."column" AS a, l2."column" AS b, l1.x AS x, l2.x AS y
    FROM numbered_long l1 JOIN numbered_long l2 ON l1.row_id = l2.row_id
    JOIN cols c1 ON c1."column" = l1."column" JOIN cols c2 ON c2."column" = l2."column"
    WHERE c1.pos <= c2.pos AND l1.x IS NOT NULL AND l2.x IS NOT NULL
),
stats AS (
    SELECT a, b, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
    FROM pairs GROUP BY a, b
)
SELECT c1."column" AS a, c2."column" AS b, s.corr
FROM cols c1 JOIN cols c2 ON c1.pos <= c2.pos
LEFT JOIN stats s ON s.a = c1."column" AND s.b = c2."column"
