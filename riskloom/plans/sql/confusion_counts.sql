-- Confusion counts of (1 - EXT_SOURCE_2) > 0.5 against the label.
WITH counts AS (
    SELECT count(*) FILTER (WHERE TARGET = 0 AND NOT (1 - EXT_SOURCE_2 > 0.5)) AS tn,
           count(*) FILTER (WHERE TARGET = 0 AND 1 - EXT_SOURCE_2 > 0.5) AS fp,
           count(*) FILTER (WHERE TARGET = 1 AND NOT (1 - EXT_SOURCE_2 > 0.5)) AS fn,
           count(*) FILTER (WHERE TARGET = 1 AND 1 - EXT_SOURCE_2 > 0.5) AS tp
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
)
SELECT tn, fp, fn, tp FROM counts
