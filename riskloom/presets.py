"""The loan-default schema as a preset: table names, keys and feature definitions.

Operators take key, label and column names as arguments; this module holds the
values for the loan warehouse so that jobs and tests agree on them.
"""

from __future__ import annotations

# Raw tables of the warehouse, in load order.
APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
PREVIOUS = "previous_application"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
CREDIT_CARD = "credit_card_balance"
INSTALLMENTS = "installments_payments"
POS_CASH = "pos_cash_balance"
COLUMN_DICTIONARY = "columns_description"

APPLICATION_TABLES = [APPLICATION_TRAIN, APPLICATION_TEST]
HISTORY_TABLES = [PREVIOUS, BUREAU, BUREAU_BALANCE, CREDIT_CARD, INSTALLMENTS, POS_CASH]
DATA_TABLES = APPLICATION_TABLES + HISTORY_TABLES
RAW_TABLES = DATA_TABLES + [COLUMN_DICTIONARY]

# Keys and label.
CLIENT_ID = "SK_ID_CURR"
PREV_ID = "SK_ID_PREV"
BUREAU_ID = "SK_ID_BUREAU"
LABEL = "TARGET"
DATASET = "dataset"
TRAIN_TAG = "train"
TEST_TAG = "test"

# Ten attributes of the client dimension, in output order.
DIM_CLIENT_COLUMNS = [
    "SK_ID_CURR",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "CNT_CHILDREN",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE",
]

# Status values the feature definitions test for (compared exactly).
APPROVED = "Approved"
ACTIVE = "Active"
CLOSED_STATUS = "C"
OVERDUE_STATUSES = ["1", "2", "3", "4", "5"]

# The thirteen features the feature table keeps, in order, as (block column, feature-table name).
MASTER_FEATURES = [
    ("prev_count", "prev_count"),
    ("approved_count", "approved_count"),
    ("avg_prev_credit", "avg_prev_credit"),
    ("bureau_loans", "bureau_loans"),
    ("active_loans", "active_loans"),
    ("avg_credit_amount", "avg_credit_amount"),
    ("bureau_months", "bureau_months"),
    ("overdue_ratio", "bureau_overdue_ratio"),
    ("avg_cc_balance", "avg_cc_balance"),
    ("avg_utilization", "avg_cc_utilization"),
    ("avg_days_late", "avg_days_late"),
    ("late_count", "late_count"),
    ("pos_overdue_months", "pos_overdue_months"),
]
MASTER_FEATURE_NAMES = [name for _, name in MASTER_FEATURES]

# Features charted per class by the profile (histograms and densities).
PROFILE_CHART_COLUMNS = [
    "avg_prev_credit",
    "bureau_loans",
    "avg_cc_balance",
    "avg_days_late",
    "late_count",
    "bureau_overdue_ratio",
]

# Parent-child key relations of the warehouse: (child table, child column, parent tables, parent column).
KEY_RELATIONS = [
    (BUREAU_BALANCE, BUREAU_ID, [BUREAU], BUREAU_ID),
    (CREDIT_CARD, PREV_ID, [PREVIOUS], PREV_ID),
    (INSTALLMENTS, PREV_ID, [PREVIOUS], PREV_ID),
    (POS_CASH, PREV_ID, [PREVIOUS], PREV_ID),
    (PREVIOUS, CLIENT_ID, APPLICATION_TABLES, CLIENT_ID),
    (BUREAU, CLIENT_ID, APPLICATION_TABLES, CLIENT_ID),
    (CREDIT_CARD, CLIENT_ID, APPLICATION_TABLES, CLIENT_ID),
    (INSTALLMENTS, CLIENT_ID, APPLICATION_TABLES, CLIENT_ID),
    (POS_CASH, CLIENT_ID, APPLICATION_TABLES, CLIENT_ID),
]

# The id each table is keyed by.
TABLE_KEYS = [
    (APPLICATION_TRAIN, CLIENT_ID),
    (APPLICATION_TEST, CLIENT_ID),
    (PREVIOUS, PREV_ID),
    (BUREAU, BUREAU_ID),
    (COLUMN_DICTIONARY, "ROW_NUM"),
]

# Boosted-tree settings of the default model.
MODEL_PARAMS = {
    "learning_rate": 0.05,
    "max_depth": 7,  # at most 128 leaves, so depth stays within 8
    "feature_fraction": 0.8,
    "row_fraction": 0.8,
    "max_rounds": 2000,
    "patience": 100,
    "max_bins": 255,
    "min_rows_per_leaf": 20,
    "seed": 42,
}
HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42
