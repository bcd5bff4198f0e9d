-- Training and test applications stacked with a dataset tag.
WITH fact AS (
    SELECT *, 'train' AS dataset FROM application_train
    UNION ALL BY NAME
    SELECT *, 'test' AS dataset FROM application_test
)
SELECT SK_ID_CURR, dataset, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, AMT_INCOME_TOTAL,
       AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3
FROM fact
