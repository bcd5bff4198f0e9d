"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.session import run_dir

SLICE_BYTES = 8_000_000
SUM_TASKS = 16


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Writes ``rows`` once under the shared folder and reads them back.

    Later steps then start from files that every executor can reach, so a lost
    executor never repeats the work before this point."""
    path = f"{run_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fresh_name(rows: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``rows`` has the name."""
    taken = {c.lower() for c in rows.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without(rows: DataFrame, *names: str) -> DataFrame:
    """Drops the columns that a result is about to add, so that its own win."""
    taken = {n.lower() for n in names}
    return rows.select(*[rows[f"`{c}`"] for c in rows.columns if c.lower() not in taken])


def text_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of whole rows with about ``max_bytes`` of text,
    so that working memory follows the slice and not the batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
        pa.default_memory_pool().release_unused()


def combined(rows: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], add: np.ufunc = np.add) -> np.ndarray | None:
    """Adds up arrays of one fixed shape that ``measure`` makes from the batches of each task.

    SUM_TASKS tasks add up those of all others, and one task theirs, so that the driver
    gets a single array. Without any array the result is None."""

    def packed(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else add(total, array)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"kind": [total.dtype.str], "data": pa.array([total.tobytes()], pa.binary())})

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row in batch.to_pylist():
                yield np.frombuffer(row["data"], row["kind"])

    fields = "kind string, data binary"
    sums = rows.mapInArrow(lambda batches: packed(measure(batches)), fields)
    for tasks in (SUM_TASKS, 1):
        sums = sums.repartition(tasks).mapInArrow(lambda batches: packed(unpacked(batches)), fields)
    found = sums.first()
    return np.frombuffer(found.data, found.kind) if found else None
