"""Incremental refresh and streaming jobs equal a one-shot build on the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.operators import assemble, features
from riskloom.plans.incremental import FeatureTableMaintainer
from riskloom.streaming import features as stream_features
from tests import cases
from tests.helpers import rows_match

SUMMARY = ["SK_ID_CURR", "TARGET", *P.MASTER_FEATURE_NAMES]


def _batch_build(t):
    fact = assemble.fact_application(t[P.APPLICATION_TRAIN], t[P.APPLICATION_TEST])
    return assemble.master_features(fact, features.history_blocks(t)).select(*SUMMARY)


def _halves(df):
    h = F.abs(F.xxhash64(*df.columns)) % 2
    return df.where(h == 0), df.where(h == 1)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1])
def test_refresh_equals_batch_build_and_rerun_changes_nothing(spark, scratch, rows_per_bucket):
    t = cases.warehouse(spark)
    m = FeatureTableMaintainer(spark, scratch, rows_per_bucket=rows_per_bucket)
    m.initialize(assemble.fact_application(t[P.APPLICATION_TRAIN], t[P.APPLICATION_TEST]))
    # Months arrive before their loans here, so the bridge must catch up later.
    m.refresh("months", {P.BUREAU_BALANCE: t[P.BUREAU_BALANCE]})
    early = {name: _halves(t[name])[0] for name in P.HISTORY_TABLES if name != P.BUREAU_BALANCE}
    late = {name: _halves(t[name])[1] for name in P.HISTORY_TABLES if name != P.BUREAU_BALANCE}
    m.refresh("early", early)
    assert m.refresh("late", late)
    assert not m.refresh("late", late)
    assert rows_match(m.features().select(*SUMMARY).collect(), _batch_build(t).collect())
    assert m.features().count() == 4
    assert m.buckets == (4 if rows_per_bucket == 1 else 1)


def test_refresh_reads_a_batch_once(spark, scratch):
    t = cases.warehouse(spark)
    m = FeatureTableMaintainer(spark, scratch)
    m.initialize(assemble.fact_application(t[P.APPLICATION_TRAIN], t[P.APPLICATION_TEST]))
    rows, seen = t[P.INSTALLMENTS], spark.sparkContext.accumulator(0)

    def noted(row):
        seen.add(1)
        return row

    m.refresh("payments", {P.INSTALLMENTS: spark.createDataFrame(rows.rdd.map(noted), rows.schema)})
    assert seen.value == rows.count() > 0


def _drop_files(df, folder):
    df.repartition(3).write.parquet(folder)


def test_stream_feature_table(spark, scratch):
    t = cases.warehouse(spark)
    m = FeatureTableMaintainer(spark, f"{scratch}/state")
    m.initialize(assemble.fact_application(t[P.APPLICATION_TRAIN], t[P.APPLICATION_TEST]))
    folders = {}
    for name in P.HISTORY_TABLES:
        _drop_files(t[name], f"{scratch}/in/{name}")
        folders[name] = f"{scratch}/in/{name}"
    schemas = {name: t[name].schema for name in P.HISTORY_TABLES}
    got = stream_features.stream_history_into_features(spark, m, folders, schemas, f"{scratch}/ck")
    assert rows_match(got.select(*SUMMARY).collect(), _batch_build(t).collect())
