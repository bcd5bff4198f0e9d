"""Small hand-made warehouse tables with their expected features.

The rows are invented for the tests; they include null statuses, lowercase and
padded status variants, zero card limits, months of an unknown loan, a client
without an application and an application without history.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PREVIOUS = (
    "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, AMT_CREDIT double, CNT_PAYMENT double, "
    "DAYS_DECISION long, AMT_DOWN_PAYMENT double, AMT_ANNUITY double"
)
BUREAU = (
    "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, AMT_CREDIT_SUM double, "
    "AMT_CREDIT_MAX_OVERDUE double, DAYS_CREDIT long, AMT_CREDIT_SUM_DEBT double"
)
BUREAU_BALANCE = "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string"
CREDIT_CARD = (
    "SK_ID_PREV long, SK_ID_CURR long, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL long, "
    "AMT_DRAWINGS_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double"
)
INSTALLMENTS = (
    "SK_ID_PREV long, SK_ID_CURR long, AMT_INSTALMENT double, AMT_PAYMENT double, "
    "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double"
)
POS_CASH = "SK_ID_PREV long, SK_ID_CURR long, SK_DPD long, MONTHS_BALANCE long"
TRAIN = "SK_ID_CURR long, TARGET int, CODE_GENDER string, AMT_CREDIT double"
TEST = "SK_ID_CURR long, CODE_GENDER string, AMT_CREDIT double"


def warehouse(spark: SparkSession) -> dict:
    return {
        "application_train": spark.createDataFrame(
            [(1, 0, "F", 1000.0), (2, 1, "M", 2000.0), (3, 0, "F", 3000.0)], TRAIN
        ),
        "application_test": spark.createDataFrame([(4, "M", 500.0)], TEST),
        "previous_application": spark.createDataFrame(
            [
                (1, 1, "Approved", 100.0, 12.0, -10, None, 10.0),
                (2, 1, "Refused", 300.0, None, -5, None, 30.0),
                (3, 2, None, None, None, -7, 5.0, None),
                (4, 99, "Approved", 50.0, 6.0, -1, 0.0, 5.0),
                (5, 3, "approved", 10.0, None, -3, None, None),
                (6, 3, " Approved", 20.0, None, -4, None, None),
            ],
            PREVIOUS,
        ),
        "bureau": spark.createDataFrame(
            [
                (10, 1, "Active", 1000.0, None, -100, 400.0),
                (11, 1, "Closed", 3000.0, 20.0, -300, None),
                (12, 4, "Active", None, None, -50, None),
            ],
            BUREAU,
        ),
        "bureau_balance": spark.createDataFrame(
            [(10, 0, "C"), (10, -1, "1"), (10, -2, "X"), (10, -3, None), (10, -4, "0"), (11, 0, "5"), (77, 0, "1"),
             (11, -1, "c")],
            BUREAU_BALANCE,
        ),
        "credit_card_balance": spark.createDataFrame(
            [(1, 1, 100.0, 0, 50.0, 10.0), (1, 1, 300.0, 200, 50.0, 30.0), (2, 2, -20.0, 0, 10.0, 0.0)], CREDIT_CARD
        ),
        "installments_payments": spark.createDataFrame(
            [
                (1, 1, 100.0, 100.0, -30.0, -26.0),
                (1, 1, 100.0, 50.0, -60.0, -70.0),
                (1, 1, 100.0, None, -90.0, None),
                (2, 2, 80.0, 80.0, -5.0, -5.0),
            ],
            INSTALLMENTS,
        ),
        "pos_cash_balance": spark.createDataFrame([(1, 1, 0, -1), (1, 1, 3, -2), (2, 4, None, -6)], POS_CASH),
    }


# Expected thirteen features per application id, in feature-table order.
EXPECTED_MASTER = {
    1: (2, 1, 200.0, 2, 1, 2000.0, 7, 2 / 7, 200.0, 0.25, -3.0, 1, 1),
    2: (1, 0, 0.0, 0, 0, 0.0, 0, 0.0, -20.0, 0.0, 0.0, 0, 0),
    3: (2, 0, 15.0, 0, 0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0, 0),
    4: (0, 0, 0.0, 1, 1, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0, 0),
}
