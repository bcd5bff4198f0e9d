-- The twenty most positively correlated columns, ties by name.
WITH {label_pairs}
SELECT row_number() OVER (ORDER BY corr DESC, "column") AS rank, "column", corr
FROM label_corr WHERE corr IS NOT NULL ORDER BY rank LIMIT 20
