"""Vector compression: short codes into learned codebooks, matched with entry bitmasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import combined, without

STEP_ROWS = 16_384
WORD = 64


class Codebook:
    """The entries of one part, with a bitmask of entries for every prefix of every
    dimension's sorted coordinates. Two prefixes then give the entries of a range, and
    ranges of all dimensions are intersected 64 entries at a time."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.count = entries, len(entries)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        words = -(-self.count // WORD)
        self.prefixes = np.zeros((entries.shape[1], self.count + 1, words), np.uint64)
        for d in range(entries.shape[1]):
            for i, entry in enumerate(order[:, d]):
                self.prefixes[d, i + 1] = self.prefixes[d, i]
                self.prefixes[d, i + 1, entry // WORD] |= np.uint64(1 << int(entry) % WORD)

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, entry) pairs, by row, of entries at most ``radius`` away in every dimension."""
        masks = np.full((len(x), self.prefixes.shape[2]), ~np.uint64(0))
        for d, prefixes in enumerate(self.prefixes):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius)
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, side="right")
            masks &= prefixes[high] ^ prefixes[low]
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def nearest(self, x: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (the first among equals) and squared distance of every row.

        The search starts with the radius ``reach``. An entry found no farther away than
        the radius is the nearest; otherwise the radius grows, to the distance of the best
        entry found so far or to twice its size."""
        best = np.full(len(x), -1)
        error = np.zeros(len(x), np.int64)
        open_, radius = np.arange(len(x)), np.full(len(x), max(1, reach))
        while len(open_):
            rows, entries = self.within(x[open_], radius)
            distances = ((x[open_[rows]] - self.entries[entries]) ** 2).sum(axis=1)
            met, starts = np.unique(rows, return_index=True)
            least = np.minimum.reduceat(distances * self.count + entries, starts) if len(met) else np.empty(0, np.int64)
            best[open_[met]], error[open_[met]] = least % self.count, least // self.count
            wider = radius * 2
            wider[met] = np.ceil(np.sqrt(error[open_[met]])).astype(np.int64)
            left = np.ones(len(open_), bool)
            left[met] = wider[met] > radius[met]
            open_, radius = open_[left], wider[left]
        return best, error


def _blocks(batches: Iterator[pa.RecordBatch], vector: str, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_ROWS):
            block = batch.slice(at, STEP_ROWS)
            yield block, block.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (parts x entries x components) for vectors of whole numbers.

    They start as the vectors with the smallest keys. Every round assigns each part of each
    vector to its nearest entry and moves an entry to the floored mean of what it got;
    tasks add up sums and counts, so that only one array of fixed size comes back. Vectors
    must be complete and of one length; fewer vectors than ``entries`` give fewer entries."""
    first = [r[0] for r in vectors.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)
    reach = np.ones(parts, np.int64)
    for _ in range(rounds if first else 0):
        known = [Codebook(b) for b in books]

        def measure(batches: Iterator[pa.RecordBatch], known=known, reach=reach) -> Iterator[np.ndarray]:
            for _, x in _blocks(batches, vector, length):
                sums = np.zeros((parts, known[0].count, length // parts + 2), np.int64)
                for p, part in enumerate(np.split(x, parts, axis=1)):
                    best, error = known[p].nearest(part, int(reach[p]))
                    np.add.at(sums[p], best, np.column_stack([part, np.ones_like(error), error]))
                yield sums.ravel()

        sums = combined(vectors.select(vector), measure).reshape(parts, len(first), -1)
        counts = sums[:, :, -2]
        books = np.where(counts[:, :, None] > 0, sums[:, :, :-2] // np.maximum(counts, 1)[:, :, None], books)
        reach = np.sqrt(sums[:, :, -1].sum(axis=1) / counts.sum(axis=1)).astype(np.int64) + 1
    return books


def encode(vectors: DataFrame, codebooks: np.ndarray, vector: str) -> DataFrame:
    """Adds ``code`` (one byte for each part: the nearest entry) and ``error`` (the squared
    distance to the vector that the code stands for). At most 256 entries have a code."""
    rows = without(vectors, "code", "error")
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Codebook(b) for b in codebooks]
        reach = [1] * parts
        for block, x in _blocks(batches, vector, parts * width):
            found = [known[p].nearest(part, reach[p]) for p, part in enumerate(np.split(x, parts, axis=1))]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            errors = np.array([error for _, error in found])
            reach = [int(e) + 1 for e in np.sqrt(errors.mean(axis=1))] if len(x) else reach
            ends = pa.py_buffer(np.arange(0, codes.size + 1, parts, dtype=np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(x), [None, ends, pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([*block.columns, packed, pa.array(errors.sum(axis=0))], names=names)

    names = [*rows.columns, "code", "error"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, code binary, error long")


def compress(vectors: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks that they refer to; see ``encode``.

    ``vector`` is an array of whole numbers below 2^26 in size. Null vectors and vectors
    that hold nulls are left out, as are those of another length than the vector with the
    smallest key. Repeated rows and null keys are kept; ties between entries go to the
    first. An empty table gives an empty result and no entries. Existing columns named code
    or error are replaced."""
    whole = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()))
    whole = whole.withColumn(vector, F.col(vector).cast("array<long>"))
    first = whole.orderBy(F.col(key).asc_nulls_last(), vector).select(F.size(vector)).first()
    if first is not None:
        whole = whole.where(F.size(vector) == first[0])
    codebooks = fit_codebooks(whole, key, vector, parts, entries, rounds)
    return encode(whole, codebooks, vector), codebooks


def restore(coded: DataFrame, codebooks: np.ndarray, vector: str) -> DataFrame:
    """Adds ``vector``: the entries that each ``code`` names, joined. Null codes give null."""
    rows = without(coded, vector)
    names = [*rows.columns, vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [
                None if code is None else codebooks[np.arange(len(code)), np.frombuffer(code, np.uint8)].ravel()
                for code in batch.column("code").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors, pa.list_(pa.int64()))], names=names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, `{vector}` array<long>")
