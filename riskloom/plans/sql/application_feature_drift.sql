-- Population stability index of every feature: training rows (TARGET set) against test rows.
WITH {feature_table},
numbers AS (
    SELECT is_new, "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM (
        SELECT TARGET IS NULL AS is_new, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
                  FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
                  NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE,
                  FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE
        FROM feature_table
    ) UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(* EXCLUDE (is_new))))
),
ranked AS (
    SELECT "column", x, row_number() OVER (PARTITION BY "column" ORDER BY x) AS place, count(*) OVER (PARTITION BY "column") AS n
    FROM numbers WHERE NOT is_new AND x IS NOT NULL
),
cuts AS (
    SELECT "column", k, min(x) AS cut FROM ranked, range(1, 10) t(k) WHERE 10 * place >= k * n GROUP BY "column", k
),
cut_lists AS (SELECT "column", list(cut) AS cuts FROM cuts GROUP BY "column"),
binned AS (
    SELECT is_new, "column", CASE WHEN x IS NOT NULL THEN coalesce(len(list_filter(cuts, lambda c: x > c)), 0)::VARCHAR END AS bin
    FROM numbers LEFT JOIN cut_lists USING ("column")
    UNION ALL
    SELECT is_new, "column", bin
    FROM (
        SELECT TARGET IS NULL AS is_new, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE,
               NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
               WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE
        FROM feature_table
    ) UNPIVOT INCLUDE NULLS (bin FOR "column" IN (COLUMNS(* EXCLUDE (is_new))))
),
shares AS (
    SELECT "column", greatest(count(*) FILTER (NOT is_new) / (SELECT count(*) FROM feature_table WHERE TARGET IS NOT NULL), 0.0001) AS a,
           greatest(count(*) FILTER (is_new) / (SELECT count(*) FROM feature_table WHERE TARGET IS NULL), 0.0001) AS b
    FROM binned GROUP BY "column", bin
)
SELECT "column", sum((b - a) * ln(b / a)) AS psi FROM shares GROUP BY "column"
