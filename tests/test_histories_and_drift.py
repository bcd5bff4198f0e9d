"""Loan records, leak-free histories, drift and risk bands on small hand-computed rows."""

from __future__ import annotations

import math
from riskloom.operators.drift import stability_index
from riskloom.operators.histories import earlier_loan_record, first_arrears_curves, history_before_decision
from tests.helpers import close

PREVIOUS = "SK_ID_PREV long, SK_ID_CURR long, DAYS_DECISION long, NAME_CONTRACT_STATUS string, AMT_CREDIT double"
PAYMENTS = (
    "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long,"
    "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
)
MONTHS = "SK_ID_PREV long, MONTHS_BALANCE long, SK_DPD long, NAME_CONTRACT_STATUS string"


def test_loan_record(spark):
    previous = spark.createDataFrame([(1, 9, -50, "Approved", 10.0), (2, 9, -40, "Refused", None)], PREVIOUS)
    payments = [
        (1, 9, 1.0, 1, -30.0, -32.0, 100.0, 60.0), (1, 8, 1.0, 1, -30.0, -25.0, 100.0, 40.0),  # one instalment, paid in two parts
        (1, 9, 1.0, 2, -20.0, None, 100.0, None), (3, 9, 1.0, 1, -20.0, -1.0, 5.0, 5.0),
    ]
    pos = spark.createDataFrame([(1, -1, 0, "Active"), (1, -2, 7, None)], MONTHS)
    card = spark.createDataFrame([(1, -1, 3, "Completed")], MONTHS)
    got = {r[0]: tuple(r)[1:] for r in earlier_loan_record(previous, spark.createDataFrame(payments, PAYMENTS), pos, card).collect()}
    assert got == {1: (9, 2, 200.0, 100.0, 1, 5.0, 2, 7, True), 2: (9, 0, 0.0, 0.0, 0, None, 0, None, False)}


def test_history_counts_only_earlier_days(spark):
    previous = spark.createDataFrame(
        [(1, 9, -50, "Approved", 10.0), (2, 9, -50, "Refused", 30.0), (3, 9, -10, "Approved", None), (4, 7, -10, None, 1.0)], PREVIOUS
    )
    bureau = spark.createDataFrame(
        [(9, -60, -50.0, 5.0), (9, -60, -55.0, 7.0), (9, -50, None, 9.0), (9, -5, None, 1.0)],
        "SK_ID_CURR long, DAYS_CREDIT long, DAYS_ENDDATE_FACT double, AMT_CREDIT_SUM double",
    )
    payments = [(1, 9, 1.0, 1, -30.0, -28.0, 1.0, 1.0), (1, 9, 1.0, 1, -12.0, -10.0, 1.0, 1.0), (1, 9, 1.0, 1, -90.0, None, 1.0, None)]
    got = {r[0]: tuple(r)[3:] for r in history_before_decision(previous, bureau, spark.createDataFrame(payments, PAYMENTS)).collect()}
    first = (0, 0, None, 2, 1, 6.0, 0, None, 0)
    assert got == {1: first, 2: first, 3: (2, 1, 20.0, 3, 1, 7.0, 1, 2.0, 1), 4: (0, 0, None, 0, 0, None, 0, None, 0)}


def test_arrears_curves_count_loans_observed_only_briefly(spark):
    previous = spark.createDataFrame([(i, "Cash") for i in (1, 2, 3, 4, 1)], "SK_ID_PREV long, NAME_CONTRACT_TYPE string")
    pos = [(1, -9, 0), (1, -8, 5), (1, -7, 0), (2, -3, 0), (2, -1, 0), (3, -6, 0), (3, -3, 2), (4, -1, None), (5, -2, 1)]
    fields = "SK_ID_PREV long, MONTHS_BALANCE long, SK_DPD long"
    months, card = spark.createDataFrame(pos + pos, fields), spark.createDataFrame([(2, -2, 0), (5, None, 3)], fields)
    got = {tuple(r)[:4]: r.clean_share for r in first_arrears_curves(previous, months, card).collect()}
    assert {k: round(v, 9) for k, v in got.items()} == {
        ("Cash", 0, 4, 0): 1.0, ("Cash", 1, 3, 1): round(2 / 3, 9), ("Cash", 2, 2, 0): round(2 / 3, 9), ("Cash", 3, 1, 1): 0.0, (None, 0, 1, 1): 0.0}


def test_stability_index(spark):
    fields = "x double, s string, gone int"
    old = spark.createDataFrame([(float(i), "a" if i <= 5 else None, None) for i in range(1, 11)], fields)
    new = spark.createDataFrame([(0.5, "a", 1), (float("nan"), "A", 2)], fields)
    got = {r["column"]: r.psi for r in stability_index(old, new, old.columns).collect()}

    def psi(*shares):
        return sum((b - a) * math.log(b / a) for a, b in shares)

    assert close(got["x"], psi((0.1, 0.5), (1e-4, 0.5), *[(0.1, 1e-4)] * 9))
    assert close(got["s"], psi((0.5, 0.5), (0.5, 1e-4), (1e-4, 0.5)))
    assert close(got["gone"], psi((1.0, 1e-4), (1e-4, 1.0)))
    same = stability_index(old, old, old.columns).collect()
    assert len(same) == 3 and all(r.psi == 0 for r in same)
    assert all(r.psi is None for r in stability_index(old, new.limit(0), old.columns).collect())
