-- Numeric feature-table columns in long form, NaN as null.
{feature_table},
numeric_wide AS (
    SELECT COLUMNS(* EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY,
                  NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
                  NAME_HOUSING_TYPE, OCCUPATION_TYPE, WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE,
                  FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE))::DOUBLE
    FROM feature_table
),
numeric_long AS (
    SELECT "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x
    FROM numeric_wide UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*)))
)
