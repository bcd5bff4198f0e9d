"""Warehouse views and the star assembly of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import presets as P
from riskloom.functions import fill_zero


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Appends a constant tag column."""
    return df.withColumn(column, F.lit(value))


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Aligns columns by name, fills columns missing on one side with nulls, keeps duplicates."""
    return a.unionByName(b, allowMissingColumns=True)


def fact_application(train: DataFrame, test: DataFrame, tag: str = P.DATASET) -> DataFrame:
    """Training and test applications stacked with a ``dataset`` tag; test rows get a null label.

    Repeated rows and ids are kept; values are not trimmed or recoded.
    """
    return union_by_name(tag_source(train, tag, P.TRAIN_TAG), tag_source(test, tag, P.TEST_TAG))


def dim_client(fact: DataFrame, columns: list[str] = P.DIM_CLIENT_COLUMNS) -> DataFrame:
    """Distinct attribute tuples; an id whose attributes differ between rows appears once per tuple."""
    return fact.select(*columns).distinct()


def dim_client_conflicts(dim: DataFrame, key: str = P.CLIENT_ID) -> DataFrame:
    """Clients with more than one distinct attribute tuple, and how many they have."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)


def star_left_join(base: DataFrame, blocks: list[DataFrame], key: str = P.CLIENT_ID) -> DataFrame:
    """Left-joins blocks that are unique per key onto the base; the base row count holds.

    Each block comes out of a ``groupBy(key)``, so it is already hash-partitioned on
    the key and the joins reuse that partitioning; only the base is shuffled once.
    AQE turns a join into a broadcast only when a block is measured small at run time.
    """
    out = base
    for block in blocks:
        out = out.join(block, key, "left")
    return out


def merged_blocks(blocks: list[DataFrame], key: str = P.CLIENT_ID) -> DataFrame:
    """One row per key with the columns of all blocks, which are unique per key.

    For blocks read back from storage, which have lost their partitioning: stacked and
    grouped, they share one shuffle instead of taking one each."""
    stacked = blocks[0]
    for block in blocks[1:]:
        stacked = stacked.unionByName(block, allowMissingColumns=True)
    # A key has at most one value per column, so any aggregate that skips nulls returns it.
    return stacked.groupBy(key).agg(*[F.max(c).alias(c) for c in stacked.columns if c != key])


def master_features(fact: DataFrame, blocks: dict[str, DataFrame], key: str = P.CLIENT_ID) -> DataFrame:
    """Every application column (without the dataset tag) followed by the thirteen
    history features, zero-filled where a client has no history or only nulls."""
    wanted = {block_col for block_col, _ in P.MASTER_FEATURES}
    trimmed = [
        block.select(key, *[c for c in block.columns if c in wanted]) for block in blocks.values()
    ]
    base = fact.drop(P.DATASET)
    joined = base.join(merged_blocks(trimmed, key), key, "left")
    return joined.select(
        *[F.col(c) for c in base.columns],
        *[fill_zero(block_col).alias(name) for block_col, name in P.MASTER_FEATURES],
    )


def client_features_all(fact: DataFrame, blocks: dict[str, DataFrame], key: str = P.CLIENT_ID) -> DataFrame:
    """Every application row with all thirty-one history features, nulls kept where a
    client has no rows of a kind."""
    base = fact.select(key, P.DATASET)
    ordered = [blocks[name] for name in (
        "agg_previous", "agg_bureau", "agg_bureau_balance", "agg_credit_card", "agg_installments", "agg_pos_cash"
    )]
    return star_left_join(base, ordered, key)
