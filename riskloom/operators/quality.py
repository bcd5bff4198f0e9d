"""Data-quality reports over the raw tables: missing values, repeated rows, orphan
keys, key uniqueness, category frequencies and history coverage.

Wherever a key may be heavily skewed (one client can own a large share of a
history table), rows are first counted per key so that joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.profile import missing_counts, numeric_columns, string_columns


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, missing_pct) for every column with at least one missing value."""
    frames = [
        missing_counts(df).where(F.col("missing") > 0).select(
            F.lit(name).alias("table"), "column", (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct")
        )
        for name, df in tables.items()
    ]
    return union_all(frames)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (over all columns; nulls equal nulls, NaN equals NaN) and
    repeated rows per table: one grouping over all columns, then its group count."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        frames.append(
            groups.agg(
                F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return union_all(frames)


def orphan_keys(child: DataFrame, child_col: str, parents: list[DataFrame], parent_col: str, relation: str) -> DataFrame:
    """Child rows whose non-null key has no parent row, and how many distinct keys that is.

    Child rows are counted per key before the join, so a hot key is one row.
    """
    per_key = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    parent_keys = union_all([p.select(F.col(parent_col).alias("_k")) for p in parents]).distinct()
    flagged = per_key.join(parent_keys.withColumn("_known", F.lit(True)), "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_keys")


def key_uniqueness(df: DataFrame, key: str, key_name: str) -> DataFrame:
    """rows, null_rows, distinct non-null keys and keys that occur on more than one row."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_rows"),
        F.count("_k").alias("distinct_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
    ).select(F.lit(key_name).alias("key_name"), F.col("rows").cast("long"), F.col("null_rows").cast("long"), "distinct_keys", "repeated_keys")


def category_frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per exact value (null included) of every string column of every table."""
    frames = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        long = df.select(*cols).unpivot([], cols, "column", "value")
        frames.append(
            long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table"), "column", "value", "n"
            )
        )
    return union_all(frames)


def default_rate_by_category(df: DataFrame, label: str, exclude: list[str] = ()) -> DataFrame:
    """Rows, defaults and default rate per value (null included) of each string column."""
    cols = string_columns(df, exclude)
    long = df.select(label, *cols).unpivot([label], cols, "column", "value")
    agg = long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("defaults")
    )
    return agg.select("column", "value", "rows", "defaults", (F.col("defaults") * 100.0 / F.col("rows")).alias("rate_pct"))


def history_coverage(fact: DataFrame, block_keys: dict[str, DataFrame], key: str, dataset: str) -> DataFrame:
    """Per dataset and history block: applications, those with history of that kind, share."""
    keys = union_all(
        [ids.select(F.col(key).alias(key)).where(F.col(key).isNotNull()).distinct().select(F.lit(b).alias("block"), key)
         for b, ids in block_keys.items()]
    )
    apps = fact.groupBy(dataset, key).agg(F.count(F.lit(1)).alias("_apps"))
    covered = apps.join(keys, key).groupBy(dataset, "block").agg(F.sum("_apps").alias("with_history"))
    totals = apps.groupBy(dataset).agg(F.sum("_apps").alias("applications"))
    grid = totals.withColumn("block", F.explode(F.array(*[F.lit(b) for b in block_keys])))
    return grid.join(covered, [dataset, "block"], "left").select(
        dataset,
        "block",
        F.col("applications").cast("long"),
        F.coalesce(F.col("with_history"), F.lit(0)).cast("long").alias("with_history"),
        (F.coalesce(F.col("with_history"), F.lit(0)) / F.col("applications")).alias("share"),
    )


def column_dictionary_coverage(tables: dict[str, DataFrame], dictionary: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Whether each column of each table is described in the column dictionary."""
    spark = dictionary.sparkSession
    columns = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table string, column string"
    )
    documented = dictionary.select(
        F.col("SOURCE_TABLE").alias("_src"), F.col("COLUMN_NAME").alias("column")
    ).distinct().withColumn("_hit", F.lit(True))
    joined = columns.join(
        documented,
        (F.concat(columns["table"], F.lit(suffix)) == documented["_src"]) & (columns["column"] == documented["column"]),
        "left",
    )
    return joined.select(columns["table"], columns["column"], F.coalesce(F.col("_hit"), F.lit(False)).alias("documented"))
