"""Benchmark decontamination with spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import combined, stored, text_slices
from riskloom.llm.words import split_words

#: Masks over neighbouring words: 1 counts, 0 is ignored. Together they meet every run of
#: five equal words, and texts in which every fourth or a less frequent word was replaced.
MASKS = ("11111", "1110111", "11011011", "1101011")
FILTER_BITS = 1 << 24
MISMATCH = 2.0  # equal words that a replaced one costs: the masks meet texts with up to every third word replaced
SHARE = 0.75  # equal words of an item that is found as a whole
PHRASE = 8  # equal words that may still be a common phrase: an item no longer than this must be there in full


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word without case and marks, and the text it stands in."""
    words = split_words(texts)
    words.distinct = pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\p{L}\p{N}]+", "")
    named = pc.greater(pc.binary_length(words.distinct), 0).to_numpy(zero_copy_only=False)
    places, kept = np.cumsum(named) - 1, named[words.codes]
    words.distinct = words.distinct.filter(pa.array(named))
    return words.hashes()[places[words.codes[kept]]], words.rows[kept]


def _seeds(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits into a text, and the seed hash there."""
    for number, mask in enumerate(MASKS):
        last = len(hashes) - len(mask) + 1
        if last <= 0:
            continue
        seed = np.full(last, number + 1, np.uint64)
        for at in (i for i, kept in enumerate(mask) if kept == "1"):
            seed = (seed ^ hashes[at : at + last]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(29)
        places = np.flatnonzero(rows[:last] == rows[len(mask) - 1 :])
        yield places, seed[places]


def _filter_places(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds % np.uint64(FILTER_BITS), (seeds >> np.uint64(32)) % np.uint64(FILTER_BITS)


def _seeded(batches: Iterator[pa.RecordBatch], present: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Texts as word hashes with their seeds; given a filter, only texts and seeds it lets through."""
    for batch in text_slices(batches, "text"):
        hashes, rows = _word_hashes(batch.column("text"))
        starts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        places, seeds = (np.concatenate(x) if x else np.empty(0, t) for x, t in zip(([*zip(*_seeds(hashes, rows))] or [(), ()]), (np.int64, np.uint64)))
        if present is not None:
            first, second = _filter_places(seeds)
            passed = present[first] & present[second]
            places, seeds = places[passed], seeds[passed]
        order = np.argsort(places, kind="stable")
        places, seeds = places[order], seeds[order]
        cuts = np.searchsorted(places, starts)
        kept = np.flatnonzero(np.diff(cuts)) if len(places) else np.empty(0, int)
        yield pa.RecordBatch.from_pydict({
            "key": batch.column("key").take(pa.array(kept)),
            "words": pa.array([hashes[starts[i] : starts[i + 1]].tobytes() for i in kept], pa.binary()),
            "seeds": pa.array([seeds[cuts[i] : cuts[i + 1]].view(np.int64) for i in kept], pa.list_(pa.int64())),
            "places": pa.array([places[cuts[i] : cuts[i + 1]] - starts[i] for i in kept], pa.list_(pa.int64())),
        })


def _overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, bool]:
    """Equal words when the item starts at ``shift``, and whether they are the whole item.

    Where too many words of the item differ, those of the best stretch count."""
    start, stop = max(0, -shift), min(len(item), len(text) - shift)
    equal = item[start:stop] == text[start + shift : stop + shift]
    if equal.sum() >= max(SHARE * len(item), min(len(item), PHRASE)):
        return int(equal.sum()), True
    gains = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -MISMATCH))])
    fall = gains - np.minimum.accumulate(gains)
    end = int(np.argmax(fall))
    begin = int(np.flatnonzero(gains[: end + 1] == gains[: end + 1].min())[0])
    return int(equal[begin:end].sum()), False


def contaminated(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, min_words: int = 12) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each of them.

    Words are compared without case and marks. Seed hashes under fixed masks, which ignore
    some word positions, are joined between items and documents; around each hit the two
    texts are laid over each other. Three quarters of the item's words must be equal (all,
    if it has at most eight), or ``min_words`` in a stretch where fewer than every third
    word was replaced.

    Columns: ``key``, matched_items (number of items found), matched_item (the one with the
    longest overlap, ties to the smallest id), matched_words. Null, empty and very short
    texts, and items of fewer than five words, match nothing; repeated rows of a key count
    as one document. Other columns are ignored.

    A fixed-size filter of all item seeds is sent to the tasks, so that only documents with
    a possible hit are shuffled; it lets more through when there are more items, but never
    loses one."""
    spark = docs.sparkSession
    kinds = {"key": docs.schema[key].dataType.simpleString(), "item": items.schema[item_key].dataType.simpleString()}
    fields = "words binary, seeds array<long>, places array<long>"
    tests = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("key"), F.col(item_text).alias("text"))
    tests = stored(tests.mapInArrow(lambda b: _seeded(b, None), f"key {kinds['item']}, {fields}"), "benchmark-seeds")

    def filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        present = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            for places in _filter_places(batch.column("seeds").flatten().to_numpy().view(np.uint64)):
                present[places] = True
        yield np.packbits(present)

    bits = combined(tests.select("seeds"), filter_bits, np.bitwise_or)
    present = spark.sparkContext.broadcast(np.zeros(FILTER_BITS // 8, np.uint8) if bits is None else bits)

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    hits = stored(rows.mapInArrow(lambda b: _seeded(b, np.unpackbits(present.value).astype(bool)), f"key {kinds['key']}, {fields}"), "seed-hits")

    def unfold(table: DataFrame, *names: str) -> DataFrame:
        return table.select("key", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("key", "s.seeds", "s.places").toDF(*names)

    # The same seed at the same relative place needs one look, however often it hits. A text
    # is attached once for each item it may hold, not for every place.
    met = unfold(hits, "key", "seed", "at").join(unfold(tests, "item", "seed", "item_at"), "seed")
    shifts = met.select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).groupBy("key", "item").agg(F.collect_set("shift").alias("shifts"))
    laid = shifts.join(hits.select("key", F.col("words").alias("text_words")), "key").join(tests.select(F.col("key").alias("item"), F.col("words").alias("item_words")), "item")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                words, item = (np.frombuffer(r[side], np.uint64) for side in ("text_words", "item_words"))
                looks = (_overlap(words, item, shift) for shift in r["shifts"])
                if equal := max((n for n, whole in looks if whole or n >= min_words), default=0):
                    found.append((r["key"], r["item"], equal))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, [batch.schema.field("key"), batch.schema.field("item"), pa.field("n", pa.int64())])], names=["key", "item", "matched_words"])

    overlaps = laid.mapInArrow(verify, f"key {kinds['key']}, item {kinds['item']}, matched_words long")
    best = overlaps.groupBy("key", "item").agg(F.max("matched_words").alias("matched_words"))
    top = F.min_by("item", F.struct(-F.col("matched_words"), F.col("item")))
    return best.groupBy(F.col("key").alias(key)).agg(F.count(F.lit(1)).alias("matched_items"), top.alias("matched_item"), F.max("matched_words").alias("matched_words"))
