-- Gaussian kernel densities per column and class on a 200-point grid over the shared [min, max],
-- Scott's bandwidth h = s * n^(-1/5); classes without variance have no curve.
WITH {feature_table},
wide AS (
    SELECT TARGET, avg_prev_credit::DOUBLE AS avg_prev_credit, bureau_loans::DOUBLE AS bureau_loans,
           avg_cc_balance::DOUBLE AS avg_cc_balance, avg_days_late::DOUBLE AS avg_days_late,
           late_count::DOUBLE AS late_count, bureau_overdue_ratio::DOUBLE AS bureau_overdue_ratio
    FROM feature_table WHERE TARGET IS NOT NULL
),
kept AS (
    SELECT "column", TARGET, x
    FROM wide UNPIVOT (x FOR "column" IN (avg_prev_credit, bureau_loans, avg_cc_balance, avg_days_late,
                                          late_count, bureau_overdue_ratio))
    WHERE NOT isnan(x)
),
span AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM kept GROUP BY "column"),
bandwidths AS (
    SELECT "column", TARGET, count(*) AS n, stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h
    FROM kept GROUP BY "column", TARGET HAVING stddev_samp(x) > 0
),
grid AS (
    SELECT "column", p.point, lo, hi,
           CASE WHEN p.point = 199 THEN hi ELSE lo + p.point * ((hi - lo) / 199) END AS g
    FROM span CROSS JOIN range(0, 200) p(point)
),
sums AS (
    SELECT b."column", b.TARGET, gr.point, gr.g, gr.lo, gr.hi, b.n, b.h,
           sum(exp(-((gr.g - k.x) / b.h) * ((gr.g - k.x) / b.h) / 2)) AS kernel_sum
    FROM bandwidths b
    JOIN grid gr ON gr."column" = b."column"
    JOIN kept k ON k."column" = b."column" AND k.TARGET = b.TARGET
    GROUP BY ALL
)
SELECT "column", TARGET, point::INTEGER AS point, g AS x,
       kernel_sum / (n * h * sqrt(2 * pi())) AS density,
       kernel_sum / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 50 AS scaled
FROM sums
