-- Clients with more than one distinct attribute tuple.
SELECT SK_ID_CURR, count(*) AS versions
FROM (
    SELECT DISTINCT SK_ID_CURR, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN,
           NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE, ORGANIZATION_TYPE
    FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
)
GROUP BY SK_ID_CURR
HAVING count(*) > 1
