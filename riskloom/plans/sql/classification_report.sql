-- Per-class precision, recall and f1 with accuracy and macro and weighted means; undefined ratios are 0.
WITH counts AS (
    SELECT count(*) FILTER (WHERE TARGET = 0 AND NOT (1 - EXT_SOURCE_2 > 0.5)) AS tn,
           count(*) FILTER (WHERE TARGET = 0 AND 1 - EXT_SOURCE_2 > 0.5) AS fp,
           count(*) FILTER (WHERE TARGET = 1 AND NOT (1 - EXT_SOURCE_2 > 0.5)) AS fn,
           count(*) FILTER (WHERE TARGET = 1 AND 1 - EXT_SOURCE_2 > 0.5) AS tp
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
),
r AS (
    SELECT tn, fp, fn, tp, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS total,
           coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
           coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1
    FROM counts
),
f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
           coalesce(s0::DOUBLE / nullif(total, 0), 0) AS w0, coalesce(s1::DOUBLE / nullif(total, 0), 0) AS w1
    FROM r
)
SELECT '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp)::DOUBLE / nullif(total, 0), 0), total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total FROM f
