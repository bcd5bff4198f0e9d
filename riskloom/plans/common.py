"""Shared plumbing of the jobs: the warehouse of a source folder and the raw tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from riskloom import presets as P
from riskloom.session import shared_dir
from riskloom.sources import fs
from riskloom.sources.store import TableStore
from riskloom.sources.tables import read_table, read_tables, table_path


# Bumped whenever the way derived tables or models are computed changes, so that
# results stored by an older version are never mistaken for current ones.
DERIVED_FORMAT = 6


def warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The table store that holds what the jobs derive from ``source_dir``.

    It lives in the session's shared folder, one sub-folder per source state: the
    folder name digests the source path, the size and change time of its raw tables
    and the derivation format, so derived tables of different or rewritten inputs
    never mix.
    """
    parts = [str(DERIVED_FORMAT), source_dir.rstrip("/")]
    parts += [fs.signature(spark, table_path(source_dir, name)) for name in P.RAW_TABLES]
    digest = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
    return TableStore(spark, f"{shared_dir(spark)}/riskloom/warehouse/{digest}")


def raw_tables(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names or P.RAW_TABLES)


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)
