WITH months AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
moves AS (
    SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions
    FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY ALL
)
SELECT from_status, to_status, transitions, transitions / sum(transitions) OVER (PARTITION BY from_status) AS share
FROM moves
