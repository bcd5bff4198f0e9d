"""A folder of named Parquet tables that can be replaced or appended to safely.

Replacing a table writes a new version folder; a version counts only once Spark's
commit marker (``_SUCCESS``) is in it, and readers take the newest committed
version. A job that stops part-way therefore leaves no half-written table behind,
and a rerun simply commits a newer version: the stored result equals one clean run.

Appends are batch-numbered: a batch is committed by a small ledger entry written
after its data, so loading the same batch twice stores it once.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import fs

_COMMITTED = "_SUCCESS"


class TableStore:
    """Named tables under one root folder (a warehouse)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- whole-table replacement -------------------------------------------------

    def _versions(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        return [
            v
            for v in fs.list_names(self.spark, base)
            if v.startswith("v") and fs.exists(self.spark, f"{base}/{v}/{_COMMITTED}")
        ]

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def location(self, name: str) -> str:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
        return f"{self.root}/{name}/{versions[-1]}"

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Stores ``df`` as the new content of ``name`` and returns the stored table."""
        version = f"v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(fs.claim(f"{self.root}/{name}/{version}"))
        return self.read(name)

    def remove_older(self, name: str, keep: int = 1) -> list[str]:
        """Removes all versions of ``name`` but the newest ``keep``, current one included.

        Readers of a kept version are not disturbed. Only folders that this process wrote are
        removed; those of other processes are returned, for their owner to remove."""
        base = f"{self.root}/{name}"
        kept = self._versions(name)[-max(keep, 1) :]
        older = [f"{base}/{v}" for v in fs.list_names(self.spark, base) if v.startswith("v") and kept and v < kept[0]]
        return [folder for folder in older if not fs.remove_made(self.spark, folder)]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    # --- exactly-once batch appends ----------------------------------------------

    def _ledger(self, name: str) -> str:
        return f"{self.root}/{name}/_batches"

    def stored_batches(self, name: str) -> list[str]:
        return [b[: -len(".batch")] for b in fs.list_names(self.spark, self._ledger(name)) if b.endswith(".batch")]

    def append_batch(self, df: DataFrame, name: str, batch_id: str) -> bool:
        """Appends ``df`` as batch ``batch_id`` unless that batch is already stored.

        Returns True when the batch was written, False when it was skipped.
        """
        entry = f"{self._ledger(name)}/{batch_id}.batch"
        if fs.exists(self.spark, entry):
            return False
        folder = f"b{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{name}/data/{folder}")
        fs.write_text(self.spark, entry, folder)
        return True

    def read_batches(self, name: str, schema=None) -> DataFrame:
        """Union of the committed batches of ``name``."""
        ledger = self._ledger(name)
        folders = [
            f"{self.root}/{name}/data/{fs.read_text(self.spark, f'{ledger}/{b}.batch').strip()}"
            for b in self.stored_batches(name)
        ]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no batch of {name!r} is stored under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)


class SnapshotStore:
    """Tables that change together, committed together.

    Each change writes new table folders, then one commit file naming the current
    folder of every table and the batch that produced it. Readers follow the newest
    commit, so a change that stops before its commit leaves no trace, and a batch
    whose id is already committed is recognised and skipped: rerunning a batch after
    a stop never counts it twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def state(self) -> dict:
        names = [n for n in fs.list_names(self.spark, self._commit_dir()) if n.endswith(".json")]
        if not names:
            return {"seq": 0, "tables": {}, "batches": []}
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{names[-1]}"))

    def has(self, name: str) -> bool:
        return name in self.state()["tables"]

    def read(self, name: str) -> DataFrame:
        entry = self.state()["tables"][name]
        if isinstance(entry, dict):
            return self._read_entry(entry, list(entry["buckets"]))
        return self.spark.read.parquet(f"{self.root}/{entry}")

    # --- bucketed tables: rows spread over hash buckets of a key ---------------------
    # A bucketed table's entry is {"schema": <json>, "buckets": {bucket: folder}}.

    def bucket_entry(self, name: str) -> dict | None:
        entry = self.state()["tables"].get(name)
        return entry if isinstance(entry, dict) else None

    def _read_entry(self, entry: dict, buckets: list[str]) -> DataFrame:
        from pyspark.sql.types import StructType

        schema = StructType.fromJson(json.loads(entry["schema"]))
        folders = [entry["buckets"][b] for b in buckets if b in entry["buckets"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def read_buckets(self, name: str, buckets: list[int], entry: dict | None = None) -> DataFrame | None:
        """Rows of the given buckets only (None when the table is not stored yet).
        ``entry`` reads a version written but not yet committed."""
        entry = entry or self.bucket_entry(name)
        if entry is None:
            return None
        return self._read_entry(entry, [str(b) for b in buckets])

    def read_entry(self, entry: dict) -> DataFrame:
        return self._read_entry(entry, list(entry["buckets"]))

    def write_buckets(self, df: DataFrame, name: str, bucket_col: str) -> dict:
        """Writes ``df`` (carrying its bucket number in ``bucket_col``) as a new version
        of the buckets it holds; the other buckets keep their current folders.
        Returns the table's new entry, to be committed."""
        folder = f"{name}/v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(bucket_col).parquet(f"{self.root}/{folder}")
        entry = self.bucket_entry(name) or {"schema": df.drop(bucket_col).schema.json(), "buckets": {}}
        mapping = dict(entry["buckets"])
        prefix = f"{bucket_col}="
        for sub in fs.list_names(self.spark, f"{self.root}/{folder}"):
            if sub.startswith(prefix):
                mapping[sub[len(prefix):]] = f"{folder}/{sub}"
        return {"schema": entry["schema"], "buckets": mapping}

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.state()["batches"]

    def write(self, df: DataFrame, name: str) -> str:
        """Writes a new, not yet committed version of ``name``; returns its folder name."""
        folder = f"{name}/v{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, batch_id: str, written: dict, settings: dict | None = None) -> None:
        """Makes the written versions current and records ``batch_id`` as applied;
        ``settings`` are stored alongside (for instance a table layout)."""
        state = self.state()
        state["seq"] += 1
        state["tables"].update(written)
        state.setdefault("settings", {}).update(settings or {})
        state["batches"].append(batch_id)
        fs.write_text(self.spark, f"{self._commit_dir()}/c{state['seq']:010d}.json", json.dumps(state))
