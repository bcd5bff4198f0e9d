"""Feature jobs: the application fact, the client dimension, the six history blocks
and the stored feature table."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.operators import assemble, features, histories
from riskloom.plans.common import raw_table, raw_tables, warehouse
from riskloom.sources.store import TableStore

log = logging.getLogger(__name__)

FACT_SUMMARY_COLUMNS = [
    "SK_ID_CURR", "dataset", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "AMT_INCOME_TOTAL",
    "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
]
MASTER_SUMMARY_COLUMNS = [P.CLIENT_ID, P.LABEL] + P.MASTER_FEATURE_NAMES


def fact_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return assemble.fact_application(
        raw_table(spark, source_dir, P.APPLICATION_TRAIN), raw_table(spark, source_dir, P.APPLICATION_TEST)
    )


def build_fact_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the stacked application fact (every column plus ``dataset``), registers it
    as the view ``fact_application`` and returns its summary columns."""
    store = warehouse(spark, source_dir)
    fact = store.replace(fact_from_source(spark, source_dir), "fact_application")
    fact.createOrReplaceTempView("fact_application")
    return fact.select(*FACT_SUMMARY_COLUMNS)


def build_dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ten-attribute client tuples over training and test applications."""
    return assemble.dim_client(fact_from_source(spark, source_dir))


def dim_client_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients whose attributes disagree between their application rows."""
    return assemble.dim_client_conflicts(build_dim_client(spark, source_dir))


def build_feature_table(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Rebuilds the feature table from the raw tables into ``store``.

    Each run replaces (never appends to) every intermediate table, then the feature
    table; the aggregates are read back from storage so the final join starts from
    committed files rather than recomputing their lineage.
    """
    tables = raw_tables(spark, source_dir, P.DATA_TABLES)
    fact = assemble.fact_application(tables[P.APPLICATION_TRAIN], tables[P.APPLICATION_TEST])
    blocks = features.history_blocks(tables)
    # The six blocks are independent jobs; submitting them together lets the
    # scheduler overlap them instead of leaving executors idle between jobs.
    with ThreadPoolExecutor(max_workers=len(blocks)) as pool:
        futures = {name: pool.submit(store.replace, block, name) for name, block in blocks.items()}
        stored = {name: f.result() for name, f in futures.items()}
    master = store.replace(assemble.master_features(fact, stored), "master_features")
    log.info("master_features rows: %d", master.count())
    return master


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature table of ``source_dir``, built first when none is stored yet."""
    store = warehouse(spark, source_dir)
    if store.exists("master_features"):
        return store.read("master_features")
    return build_feature_table(spark, source_dir, store)


def build_master_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and stores the feature table; returns id, label and the thirteen features."""
    master = build_feature_table(spark, source_dir, warehouse(spark, source_dir))
    return master.select(*MASTER_SUMMARY_COLUMNS)


def _block(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return features.history_blocks(raw_tables(spark, source_dir, P.DATA_TABLES))[name]


def agg_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.agg_previous(raw_table(spark, source_dir, P.PREVIOUS))


def agg_bureau(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.agg_bureau(raw_table(spark, source_dir, P.BUREAU))


def agg_bureau_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.agg_bureau_balance(
        raw_table(spark, source_dir, P.BUREAU), raw_table(spark, source_dir, P.BUREAU_BALANCE)
    )


def agg_credit_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.agg_credit_card(raw_table(spark, source_dir, P.CREDIT_CARD))


def agg_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.agg_installments(raw_table(spark, source_dir, P.INSTALLMENTS))


def agg_pos_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.agg_pos_cash(raw_table(spark, source_dir, P.POS_CASH))


def delinquency_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of bureau loans that roll from one monthly status into another."""
    return features.roll_rates(raw_table(spark, source_dir, P.BUREAU_BALANCE))


def earlier_loan_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalments, payments and monthly balances of every earlier application."""
    names = [P.PREVIOUS, P.INSTALLMENTS, P.POS_CASH, P.CREDIT_CARD]
    return histories.earlier_loan_record(*raw_tables(spark, source_dir, names).values())


def history_before_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's history as it was known before every earlier decision."""
    names = [P.PREVIOUS, P.BUREAU, P.INSTALLMENTS]
    return histories.history_before_decision(*raw_tables(spark, source_dir, names).values())


def client_history_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """History features of every client over the last 12 and the last 24 months."""
    return histories.recent_histories(raw_tables(spark, source_dir, P.DATA_TABLES))


def first_arrears_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans never past due by month on book, per contract type."""
    return histories.first_arrears_curves(*raw_tables(spark, source_dir, [P.PREVIOUS, P.POS_CASH, P.CREDIT_CARD]).values())


def client_features_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirty-one history features per application row, without zero filling."""
    tables = raw_tables(spark, source_dir, P.DATA_TABLES)
    fact = assemble.fact_application(tables[P.APPLICATION_TRAIN], tables[P.APPLICATION_TEST])
    return assemble.client_features_all(fact, features.history_blocks(tables))


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows of every raw table and of the feature table, one row per table."""
    counts = [
        raw_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name in P.RAW_TABLES
    ]
    counts.append(
        feature_table(spark, source_dir).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("master_features").alias("table"), "rows"
        )
    )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
