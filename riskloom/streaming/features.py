"""The feature table kept current while the six history tables arrive as streams.

Each history stream feeds its micro-batches to the incremental maintainer, which
merges them into per-client partial aggregates and rewrites the feature-table rows
of the clients they touch. Micro-batch ids are recorded with each commit, so a
restart never applies a micro-batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.plans.incremental import FeatureTableMaintainer
from riskloom.streaming.aggregates import batch_prefix, file_stream


def _refresh_with(maintainer: FeatureTableMaintainer, table: str, checkpoint: str):
    prefix = batch_prefix(maintainer.store, table, checkpoint)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        maintainer.refresh(f"{prefix}{epoch_id}", {table: batch})

    return apply


def stream_history_into_features(
    spark: SparkSession,
    maintainer: FeatureTableMaintainer,
    folders: dict[str, str],
    schemas: dict[str, StructType],
    checkpoint_root: str,
    files_per_batch: int = 16,
) -> DataFrame:
    """Drains every history stream (table name -> watched folder) into the feature table.

    Each micro-batch costs a fixed number of bucket rewrites, so micro-batches take
    up to ``files_per_batch`` files at a time.
    """
    for table, folder in folders.items():
        query = (
            file_stream(spark, folder, schemas[table], files_per_batch)
            .writeStream.foreachBatch(_refresh_with(maintainer, table, f"{checkpoint_root}/{table}"))
            .option("checkpointLocation", f"{checkpoint_root}/{table}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return maintainer.features()
