"""Table store, committed snapshots, CSV reading and the warehouse load."""

from __future__ import annotations

import os

import pytest

from riskloom.plans import loading
from riskloom.sources import fs
from riskloom.sources.store import SnapshotStore, TableStore


def test_replace_ignores_uncommitted_versions(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(3), "t")
    # A write that never committed (no marker) must stay invisible.
    os.makedirs(f"{scratch}/t/v99999999999999-partial")
    assert store.read("t").count() == 3
    store.replace(spark.range(5), "t")
    assert store.read("t").count() == 5


def test_append_batch_exactly_once(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    assert store.append_batch(rows, "t", "1")
    assert not store.append_batch(rows, "t", "1")
    assert store.append_batch(rows, "t", "2")
    assert store.read_batches("t").count() == 4


def test_snapshot_commit_and_skip(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.write(spark.range(9), "t")  # written but never committed
    assert not store.has("t")
    store.commit("b1", {"t": store.write(spark.range(2), "t")})
    assert store.applied("b1") and store.read("t").count() == 2


def test_load_keeps_old_table_when_file_missing(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    df = spark.createDataFrame([(1, " padded", 2.5), (2, None, None)], "a long, b string, c double")
    manifest = loading.write_tables_as_csv({"t": df}, f"{scratch}/csv")
    first = {r.table: (r.status, r.rows) for r in loading.load_warehouse(spark, manifest, store).collect()}
    assert first == {"t": ("loaded", 2)}
    assert sorted(store.read("t").collect()) == sorted(df.collect())
    second = loading.load_warehouse(spark, {"t": f"{scratch}/nowhere.csv"}, store).collect()
    assert (second[0].status, second[0].rows) == ("missing", None)
    assert store.read("t").count() == 2


def test_small_files_appear_whole_or_not_at_all(spark, scratch, monkeypatch):
    path = f"{scratch}/ledger/1"
    real = fs._fs_and_path

    class Stopped:
        """A file system whose process ends between writing and renaming."""

        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def rename(self, source, target):
            raise KeyboardInterrupt

    monkeypatch.setattr(fs, "_fs_and_path", lambda s, p: (Stopped(real(s, p)[0]), real(s, p)[1]))
    with pytest.raises(KeyboardInterrupt):
        fs.write_text(spark, path, "whole")
    monkeypatch.undo()
    assert not fs.exists(spark, path)
    fs.write_text(spark, path, "whole")
    assert fs.read_text(spark, path) == "whole"
    with pytest.raises(FileExistsError):
        fs.write_text(spark, path, "again")
