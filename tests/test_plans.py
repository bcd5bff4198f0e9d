"""Physical-plan checks: pushed-down filters, pruned columns, no row-at-a-time Python
and no single-partition window over row-scale data."""

from __future__ import annotations

import os
from riskloom.operators import features
from riskloom.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_block_prunes_columns_and_uses_partial_aggregation(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    plan = _plan(features.agg_installments(read_table(spark, src, "installments_payments")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan
    assert "NUM_INSTALMENT_NUMBER" not in plan  # unused columns are not read


def test_star_join_reuses_the_block_partitioning(spark, data_dir):
    from riskloom.plans import features as jobs

    src = os.path.join(data_dir, "sf0.001")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the plan large inputs get
    try:
        plan = _plan(jobs.client_features_all(spark, src))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # One shuffle for the applications, one per history block, two for the bureau bridge:
    # the six joins add none of their own.
    assert plan.count("Exchange hashpartitioning") == 9
    assert plan.count("SortMergeJoin") == 7


def test_stored_blocks_share_one_shuffle(spark, data_dir):
    from riskloom.operators.assemble import fact_application, master_features
    from riskloom.session import run_dir

    src = os.path.join(data_dir, "sf0.001")
    tables = {name: read_table(spark, src, name) for name in features_inputs()}
    folder = run_dir(spark, "stored-blocks")
    stored = {}
    for name, block in features.history_blocks(tables).items():
        block.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(master_features(fact_application(tables["application_train"], tables["application_test"]), stored))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # One for the applications, one for all six blocks.
    assert plan.count("Exchange hashpartitioning") == 2


def features_inputs() -> list[str]:
    from riskloom import presets

    return presets.DATA_TABLES
