-- The most positive and the most negative label correlation, ties by name.
WITH {label_pairs}
SELECT * FROM (SELECT 'positive' AS kind, "column", corr FROM label_corr WHERE corr IS NOT NULL
               ORDER BY corr DESC, "column" LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'negative' AS kind, "column", corr FROM label_corr WHERE corr IS NOT NULL
               ORDER BY corr ASC, "column" LIMIT 1)
