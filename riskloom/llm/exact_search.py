"""Exact top-k inner products with length order and residual bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_ITEMS = 16_384
BLOCK_QUERIES = 65_536
STEP_QUERIES, STEP_ITEMS = 1_024, 2_048
HEAD = 0.25  # share of the rotated components that the first, partial sum uses


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotation(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Right singular vectors of all vectors of each dimension, strongest first.

    Partitions add up their products X'X; one small matrix per dimension comes back."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            dims = np.asarray(table["dims"])
            for d in np.unique(dims):
                x = _matrix(table.filter(pa.array(dims == d))["vector"])
                sums[int(d)] = sums.get(int(d), 0) + x.T @ x
        yield pa.RecordBatch.from_pydict({"dims": pa.array(list(sums), pa.int32()), "products": pa.array([s.ravel() for s in sums.values()], pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(products, "dims int, products array<double>")
    cells = parts.select("dims", F.posexplode("products")).groupBy("dims", "pos").agg(F.sum("col").alias("value")).collect()
    sums: dict[int, np.ndarray] = {}
    for dims, pos, value in cells:
        sums.setdefault(dims, np.zeros(dims * dims))[pos] = value
    return {d: np.linalg.svd(s.reshape(d, d))[0] for d, s in sums.items()}


def _search(queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray, item_ids: np.ndarray, axes: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Rows (query place, item place, score) that hold every query's k best items."""
    order = np.lexsort((item_ids, -np.einsum("ij,ij->i", items, items)))
    items, item_ids = items[order], item_ids[order]
    head = max(1, int(items.shape[1] * HEAD))
    near, far = np.split(items @ axes, [head], axis=1)
    lengths, rests = np.linalg.norm(items, axis=1), np.linalg.norm(far, axis=1)
    for at in range(0, len(queries), STEP_QUERIES):
        q, q_ids = queries[at : at + STEP_QUERIES], query_ids[at : at + STEP_QUERIES]
        q_near, q_far = np.split(q @ axes, [head], axis=1)
        q_length, q_rest = np.linalg.norm(q, axis=1), np.linalg.norm(q_far, axis=1)
        least = np.full(len(q), -np.inf)  # k-th best score so far
        best = np.empty((0, 3))
        for start in range(0, len(items), STEP_ITEMS):
            # Items come by falling length, so this bound holds for all that follow.
            open_ = np.flatnonzero(q_length * lengths[start] * (1 + 1e-9) + 1e-6 >= least)
            if not len(open_):
                break
            stop = start + STEP_ITEMS
            bound = q_near[open_] @ near[start:stop].T + np.outer(q_rest[open_], rests[start:stop])
            slack = 1e-9 * np.outer(q_length[open_], lengths[start:stop]) + 1e-6
            possible = (bound + slack >= least[open_, None]) & (item_ids[None, start:stop] != q_ids[open_, None])
            hit = np.flatnonzero(possible.any(axis=1))
            scores = np.where(possible[hit], q[open_[hit]] @ items[start:stop].T, -np.inf)
            if scores.shape[1] > k:
                floor = np.partition(scores, -k, axis=1)[:, -k]
            else:
                floor = np.full(len(hit), -np.inf)
            r, c = np.nonzero((scores >= np.maximum(floor, least[open_[hit]])[:, None]) & (scores > -np.inf))
            best = np.concatenate([best, np.column_stack([open_[hit][r], start + c, scores[r, c]])])
            best = best[np.lexsort((item_ids[best[:, 1].astype(int)], -best[:, 2], best[:, 0]))]
            first = np.searchsorted(best[:, 0], best[:, 0])
            rank = np.arange(len(best)) - first
            last = rank == k - 1
            least[best[last, 0].astype(int)] = best[last, 2]
            best = best[rank < k]
        yield np.column_stack([q_ids[best[:, 0].astype(int)], item_ids[best[:, 1].astype(int)], best[:, 2].astype(np.int64)])


def top_k(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the largest inner product for every query, exactly.

    Both inputs have the columns id (long) and vector (array of whole numbers, whose
    products stay below 2^53). Items are dealt into slices and queries into blocks; every
    slice meets every block once. A slice is searched by falling vector length: a query
    drops out once length alone rules the rest out, and within a step a partial sum over
    the strongest rotated components plus a bound on the rest decides which products are
    computed in full. The slices' k best per query are then merged.

    Returns query_id, rank (from 1), id and score; ties go to the smaller id, and fewer
    than k items give fewer rows. An item never answers the query with its own id. Null
    ids, null or empty vectors and vectors with nulls take no part; vectors meet only
    those of equal dimension. A query id that repeats counts once, with its smallest
    vector; repeated items count each. Other columns are ignored."""
    valid = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()) & F.col("id").isNotNull()
    queries, items = (t.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(valid) for t in (queries, items))
    items = items.withColumn("dims", F.size("vector"))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    axes = rotation(items)
    slices, blocks = items.count() // SLICE_ITEMS + 1, queries.count() // BLOCK_QUERIES + 1

    def spread(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    def meet(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.empty((0, 3), np.int64)
        if left.num_rows and right.num_rows:
            sides = (_matrix(left["vector"]), np.asarray(left["id"]), _matrix(right["vector"]), np.asarray(right["id"]))
            found = np.concatenate(list(_search(*sides, axes[key[0].as_py()], k)))
        return pa.table({"query_id": found[:, 0], "id": found[:, 1], "score": found[:, 2]})

    keys = ["dims", "slice", "block"]
    left = spread(queries, "block", blocks, "slice", slices).groupBy(*keys)
    right = spread(items, "slice", slices, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(meet, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
