-- Monthly bureau statuses per client over every (loan row, month row) pair.
SELECT b.SK_ID_CURR,
       count(*) AS bureau_months,
       count(*) FILTER (WHERE bb.STATUS = 'C') AS closed_months,
       count(*) FILTER (WHERE bb.STATUS IN ('1', '2', '3', '4', '5')) AS overdue_months,
       (count(*) FILTER (WHERE bb.STATUS IN ('1', '2', '3', '4', '5')))::DOUBLE / count(*) AS overdue_ratio
FROM bureau_balance bb
JOIN bureau b ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
