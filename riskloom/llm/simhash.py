"""Near-duplicates by SimHash, with fingerprints compared around shared anchor points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, text_slices
from riskloom.llm.components import component_roots

#: Positions 1 to 31 whose number has bit k set, as a mask of bits 0 to 30: the checks of a Hamming code.
CHECKS = [sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)]


def _fingerprints(texts: list[str | None], words: int) -> np.ndarray:
    hashes, sizes = [], []
    for text in texts:
        found = (text or "").encode().lower().split()
        if len(found) > words:
            shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
        else:
            shingles = [b" ".join(found)] if found else []
        own = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        hashes += own
        sizes.append(len(own))
    sizes = np.array(sizes)
    filled = np.flatnonzero(sizes)
    prints = np.zeros(len(texts), np.uint64)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(sizes) - sizes)[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        prints[filled] = np.packbits(ones * 2 > sizes[filled, None], axis=1, bitorder="little").view("<u8").ravel()
    return prints


def fingerprints(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a long) of every row of ``docs``.

    A-Z is lower-cased and words end at ASCII white space. A bit is set if more than half
    of the shingles' XXH64 hashes (seed 42) have it, repeats included. Texts shorter than a
    shingle are one shingle; null and empty texts have fingerprint 0."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            prints = _fingerprints(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints.view(np.int64))], names=["key", "fingerprint"])

    return rows.mapInArrow(measure, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


def _half_anchors(half: Column) -> tuple[Column, Column]:
    """The nearest anchor of a 32-bit half, and all anchors within 2 bits of it.

    Anchors are the words of the Hamming code on bits 0 to 30, with bit 31 free: every half
    has one within a single bit. The checks of a half name the bit to flip (0: none); two
    flips lead to an anchor if their numbers combine to that name."""
    low = half.bitwiseAND((1 << 31) - 1)
    name = sum((F.bit_count(low.bitwiseAND(c)) % 2 * (1 << k) for k, c in enumerate(CHECKS)), F.lit(0))
    one = F.lit(1).cast("long")

    def flip(i: Column) -> Column:
        return F.when(i > 0, F.call_function("shiftleft", one, i - 1)).otherwise(F.lit(0).cast("long"))

    nearest = half.bitwiseXOR(flip(name))
    pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i < i.bitwiseXOR(name))
    two_off = F.transform(pairs, lambda i: half.bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(name))))
    return nearest, F.concat(F.array(nearest, nearest.bitwiseXOR(1 << 31)), F.when(name > 0, two_off).otherwise(F.array().cast("array<long>")))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that differ in at most ``max_bits`` (0 to 3).

    Two fingerprints within 3 bits agree to within one bit on one of their 32-bit halves.
    On each half, a fingerprint goes to its nearest anchor (covering radius 1) and, as a
    partner, to every anchor within radius plus threshold, that is 2 bits. A near pair
    thus meets at an anchor, where its full distance is checked. The join always shuffles:
    both sides hold many times the rows of the small table they come from, by whose size
    Spark would else broadcast one of them through the driver."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: anchors are laid out for one differing bit per half")
    value = F.col("fingerprint")
    halves = [value.bitwiseAND((1 << 32) - 1), F.call_function("shiftrightunsigned", value, F.lit(32))]
    near, wide = zip(*map(_half_anchors, halves))
    # The number of the half, above an anchor's 32 bits, keeps the halves apart.
    near_keys = F.array(near[0], near[1] + (1 << 32))
    wide_keys = F.concat(wide[0], F.transform(wide[1], lambda anchor: anchor + (1 << 32)))
    left = prints.select(value.alias("a"), F.explode(near_keys).alias("anchor"))
    right = prints.select(value.alias("b"), F.explode(wide_keys).alias("anchor"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return left.join(right.hint("merge"), "anchor").where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (smallest key reachable over links).

    Equal fingerprints are one node, so a group of copies of any size is a single row until
    the end. Links between different fingerprints are merged to components in the shared
    folder. All joins shuffle, so that the driver's memory does not grow with the table. Every row comes back, repeated rows included. Null keys are never a
    component's id unless it has no other. Empty texts have fingerprint 0 and link like
    any other."""
    prints = stored(fingerprints(docs, key, text, words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("id")), "fingerprint-nodes")
    roots = component_roots(near_links(nodes, max_bits)).toDF("fingerprint", "root")
    rooted = nodes.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
