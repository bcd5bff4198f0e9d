-- Missing share (null, or NaN in floating columns) per feature-table column that has any.
WITH {feature_table},
as_text AS (SELECT COLUMNS(*)::VARCHAR FROM feature_table),
long AS (SELECT * FROM as_text UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*))))
SELECT "column", (count(*) FILTER (WHERE v IS NULL OR v = 'nan')) * 100.0::DOUBLE / count(*) AS missing_pct
FROM long
GROUP BY "column"
HAVING count(*) FILTER (WHERE v IS NULL OR v = 'nan') > 0
