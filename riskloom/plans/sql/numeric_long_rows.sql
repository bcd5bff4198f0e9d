-- Numeric feature-table columns in long form with a row number, NaN as null.
{feature_table},
numbered_wide AS (
    SELECT row_number() OVER () AS row_id,
           COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
                              NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
                              NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE,
                              FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE
    FROM feature_table
),
numbered_long AS (
    SELECT row_id, "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM numbered_wide UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(* EXCLUDE (row_id))))
)
