-- Each numeric feature-table column but the label, paired with the label per row.
{feature_table},
label_wide AS (
    SELECT TARGET::DOUBLE AS __y,
           COLUMNS(* EXCLUDE (TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
                  NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
                  NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE,
                  FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE
    FROM feature_table
),
label_pairs AS (
    SELECT "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x, __y AS y
    FROM label_wide UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(* EXCLUDE (__y))))
),
label_corr AS (
    SELECT "column",
           CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
    FROM label_pairs
    GROUP BY "column"
)
