-- Count, mean, sample deviation, extremes and interpolated quartiles per numeric column.
WITH {numeric_long}
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM numeric_long
GROUP BY "column"
