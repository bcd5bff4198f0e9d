"""Reading the warehouse's raw tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``source_dir`` (one Parquet dataset per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}
