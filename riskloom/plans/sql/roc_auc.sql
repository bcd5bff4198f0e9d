-- Exact ROC AUC of the score -EXT_SOURCE_2 against the label, ties counting one half.
WITH scores AS (SELECT TARGET AS y, -EXT_SOURCE_2 AS s FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
per_score AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM scores GROUP BY s),
ranked AS (
    SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
    FROM per_score
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_before + neg / 2.0::DOUBLE)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked
