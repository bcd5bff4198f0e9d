-- Equal-width per-class histograms (50 bins over the shared [min, max], NumPy's binning rule).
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
span AS (
    SELECT "column",
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM kept GROUP BY "column"
),
steps AS (SELECT "column", lo, hi, (hi - lo) / 50 AS step FROM span),
first_guess AS (
    SELECT k.*, s.lo, s.hi, s.step,
           CASE WHEN floor((k.x - s.lo) * (50.0::DOUBLE / (s.hi - s.lo)))::BIGINT = 50 THEN 49
                ELSE floor((k.x - s.lo) * (50.0::DOUBLE / (s.hi - s.lo)))::BIGINT END AS b0
    FROM kept k JOIN steps s USING ("column")
),
lowered AS (
    SELECT *, CASE WHEN x < (CASE WHEN b0 >= 50 THEN hi ELSE b0 * step + lo END) THEN b0 - 1 ELSE b0 END AS b1
    FROM first_guess
),
binned AS (
    SELECT "column", TARGET,
           CASE WHEN x >= (CASE WHEN b1 + 1 >= 50 THEN hi ELSE (b1 + 1) * step + lo END) AND b1 <> 49
                THEN b1 + 1 ELSE b1 END AS bin
    FROM lowered
),
counts AS (SELECT "column", TARGET, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
    SELECT c."column", c.TARGET, b.bin, s.lo + 0 AS lo0, s.hi AS hi0, s.step
    FROM (SELECT DISTINCT "column", TARGET FROM kept) c
    JOIN steps s USING ("column")
    CROSS JOIN range(0, 50) b(bin)
)
SELECT g."column", g.TARGET, g.bin::INTEGER AS bin, g.bin * g.step + g.lo0 AS lo,
       CASE WHEN g.bin + 1 >= 50 THEN g.hi0 ELSE (g.bin + 1) * g.step + g.lo0 END AS hi,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON c."column" = g."column" AND c.TARGET = g.TARGET AND c.bin = g.bin
