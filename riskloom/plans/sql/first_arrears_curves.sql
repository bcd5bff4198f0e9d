-- Kaplan-Meier estimate of staying clean, per contract type.
WITH loan AS (
    SELECT SK_ID_PREV, min(MONTHS_BALANCE) AS start, max(MONTHS_BALANCE) AS last,
           min(MONTHS_BALANCE) FILTER (SK_DPD > 0) AS arrears
    FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance
          UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance)
    WHERE MONTHS_BALANCE IS NOT NULL GROUP BY SK_ID_PREV
),
typed AS (
    SELECT (SELECT min(NAME_CONTRACT_TYPE) FROM previous_application p WHERE p.SK_ID_PREV = loan.SK_ID_PREV) AS contract_type,
           coalesce(arrears, last) - start AS month_on_book, arrears IS NOT NULL AS late
    FROM loan
),
risk AS (
    SELECT m.contract_type, m.month_on_book, count(*) AS at_risk,
           count(*) FILTER (t.late AND t.month_on_book = m.month_on_book) AS first_arrears
    FROM (SELECT DISTINCT contract_type, month_on_book FROM typed) m
    JOIN typed t ON t.contract_type IS NOT DISTINCT FROM m.contract_type AND t.month_on_book >= m.month_on_book
    GROUP BY ALL
)
SELECT contract_type, month_on_book, at_risk, first_arrears,
       product(1 - first_arrears / at_risk) OVER (PARTITION BY contract_type ORDER BY month_on_book) AS clean_share
FROM risk
