-- Pearson correlation of each numeric column with the label over complete pairs.
WITH {label_pairs}
SELECT "column", corr FROM label_corr
