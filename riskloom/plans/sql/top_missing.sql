-- The fifteen columns with the highest missing share, ties by name.
WITH {feature_table},
as_text AS (SELECT COLUMNS(*)::VARCHAR FROM feature_table),
long AS (SELECT * FROM as_text UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
profile AS (
    SELECT "column", (count(*) FILTER (WHERE v IS NULL OR v = 'nan')) * 100.0::DOUBLE / count(*) AS missing_pct
    FROM long GROUP BY "column" HAVING count(*) FILTER (WHERE v IS NULL OR v = 'nan') > 0
)
SELECT row_number() OVER (ORDER BY missing_pct DESC, "column") AS rank, "column", missing_pct
FROM profile ORDER BY rank LIMIT 15
