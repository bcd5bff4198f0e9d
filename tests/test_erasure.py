"""Erasing clients: nothing else changes, nothing of theirs stays, and a stopped run is completed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.plans.erasure import erase_clients
from riskloom.sources import fs
from riskloom.sources.store import TableStore

TABLES = ["bureau", "bureau_balance", "installments_payments"]


@pytest.fixture()
def store(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 30)], "SK_ID_CURR long, SK_ID_BUREAU long"), "bureau")
    months = [(10, 0), (10, 0), (11, -1), (20, 0), (30, 0), (99, 0), (None, 0)]
    store.replace(spark.createDataFrame(months, "SK_ID_BUREAU long, MONTHS_BALANCE long"), "bureau_balance")
    store.replace(spark.createDataFrame([(2, 5.0), (2, 5.0), (3, None), (None, 1.0)], "SK_ID_CURR long, AMT_PAYMENT double"), "installments_payments")
    return store


def contents(store):
    return {t: sorted(map(str, store.read(t).collect())) for t in TABLES}


def test_only_requested_clients_go(spark, store):
    before, unchanged = contents(store), store.location("installments_payments")
    requests = spark.createDataFrame([(1,), (1,), (7,), (None,)], "SK_ID_CURR long")
    report = {r["table"]: tuple(r)[1:] for r in erase_clients(store, requests, TABLES).collect()}
    assert report == {"bureau": (4, 2, 2), "bureau_balance": (7, 3, 4), "installments_payments": (4, 0, 4)}
    after = contents(store)
    assert after["installments_payments"] == before["installments_payments"]
    assert after["bureau"] == [r for r in before["bureau"] if "SK_ID_CURR=1," not in r]
    for name in TABLES:  # no older version is left that could still hold them
        assert [f"{store.root}/{name}/{v}" for v in fs.list_names(spark, f"{store.root}/{name}")] == [store.location(name)]
    assert not fs.exists(spark, unchanged)
    again = {r["table"]: r.rows_removed for r in erase_clients(store, requests, TABLES).collect()}
    assert set(again.values()) == {0} and contents(store) == after


def test_a_stopped_erasure_is_completed(spark, store, monkeypatch):
    requests, replace = spark.createDataFrame([(1,)], "SK_ID_CURR long"), TableStore.replace

    def stop_at_loans(self, df, name):
        if name == "bureau":
            raise InterruptedError
        return replace(self, df, name)

    monkeypatch.setattr(TableStore, "replace", stop_at_loans)
    with pytest.raises(InterruptedError):
        erase_clients(store, requests, TABLES)
    monkeypatch.setattr(TableStore, "replace", replace)
    erase_clients(store, requests, TABLES)
    assert store.read("bureau").where("SK_ID_CURR = 1").isEmpty()
    assert store.read("bureau_balance").where(F.col("SK_ID_BUREAU").isin(10, 11)).isEmpty()


def test_versions_of_other_processes_stay(spark, store):
    kept = spark.createDataFrame([(4, 1.0)], "SK_ID_CURR long, AMT_PAYMENT double")
    foreign = f"{store.root}/installments_payments/v00000000000001-elsewhere"
    kept.write.parquet(foreign)
    store.replace(kept, "installments_payments")
    assert store.remove_older("installments_payments", keep=2) == [foreign]
    assert len(fs.list_names(spark, f"{store.root}/installments_payments")) == 3
    assert store.remove_older("installments_payments") == [foreign] and fs.exists(spark, foreign)
