"""Loading raw comma-separated files into the warehouse, and the CSV readers as jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import csv, fs
from riskloom.sources.store import TableStore

log = logging.getLogger(__name__)

# Columns whose type is fixed whatever the file holds (statuses mix digits and letters).
PINNED_TYPES = {"STATUS": csv.STRING}


def load_table(spark: SparkSession, path: str, name: str, store: TableStore) -> DataFrame:
    """Infers the file's types from every line, reads it dropping malformed lines and
    stores all columns, replacing an older version of the table."""
    schema = csv.infer_schema(spark, path, PINNED_TYPES)
    stored = store.replace(csv.read_csv_dropping_malformed(spark, path, schema), name)
    return stored


def load_warehouse(spark: SparkSession, manifest: dict[str, str], store: TableStore) -> DataFrame:
    """Loads each table of ``manifest`` (table name -> CSV path) into ``store``.

    A missing file is reported as ``missing`` and leaves any table stored by an
    earlier run untouched. Returns (table, status, rows) with the stored row count.
    """
    report = []
    for name, path in manifest.items():
        if not fs.exists(spark, path):
            log.warning("file for %s not found at %s; keeping any stored table", name, path)
            report.append((name, "missing", None))
            continue
        stored = load_table(spark, path, name, store)
        report.append((name, "loaded", stored.count()))
    return spark.createDataFrame(report, "table string, status string, rows bigint")


def read_declared(spark: SparkSession, path: str, schema, store: TableStore, name: str, multi_line: bool = False) -> DataFrame:
    """Reads CSV text with a declared schema and stores it as a columnar table;
    ``multi_line`` allows line breaks inside quoted fields."""
    return store.replace(csv.read_csv(spark, path, schema, multi_line), name)


def read_dropping_malformed(spark: SparkSession, path: str, schema, store: TableStore, name: str) -> DataFrame:
    """Reads CSV text, drops malformed lines, stores every column and logs the count of
    dropped lines. The stored table does not depend on later column selections."""
    stored = store.replace(csv.read_csv_dropping_malformed(spark, path, schema), name)
    dropped = csv.data_line_count(spark, path) - stored.count()
    log.info("%s: dropped %d malformed lines", name, dropped)
    return stored


def inferred_types(spark: SparkSession, manifest: dict[str, str]) -> DataFrame:
    """(table, column, spark_type) inferred from the whole of each file."""
    rows = []
    for name, path in manifest.items():
        rows.extend((name, c, t) for c, t in csv.type_names(csv.infer_schema(spark, path, PINNED_TYPES)))
    return spark.createDataFrame(rows, "table string, column string, spark_type string")


def write_tables_as_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Writes each table as CSV text under ``folder``; returns the manifest of paths."""
    manifest = {}
    for name, df in tables.items():
        path = f"{folder}/{name}.csv"
        csv.write_csv(df, path)
        manifest[name] = path
    return manifest
