-- One-row profile summary: shape, default rate, columns with missing values, extreme label correlations.
WITH {label_pairs},
as_text AS (SELECT COLUMNS(*)::VARCHAR FROM feature_table),
long AS (SELECT * FROM as_text UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
missing AS (
    SELECT count(*) AS n
    FROM (SELECT "column" FROM long GROUP BY "column" HAVING count(*) FILTER (WHERE v IS NULL OR v = 'nan') > 0)
),
top_pos AS (SELECT "column", corr FROM label_corr WHERE corr IS NOT NULL ORDER BY corr DESC, "column" LIMIT 1),
top_neg AS (SELECT "column", corr FROM label_corr WHERE corr IS NOT NULL ORDER BY corr ASC, "column" LIMIT 1)
SELECT (SELECT count(*) FROM feature_table) AS total_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'application_train') + 13 AS total_columns,
       (SELECT avg(TARGET::DOUBLE) * 100 FROM feature_table WHERE TARGET IS NOT NULL) AS default_rate_pct,
       (SELECT n FROM missing) AS missing_columns,
       top_pos."column" AS top_positive_column, top_pos.corr AS top_positive_corr,
       top_neg."column" AS top_negative_column, top_neg.corr AS top_negative_corr
FROM top_pos, top_neg
