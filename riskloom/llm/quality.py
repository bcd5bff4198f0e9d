"""Quality classifier: kernel ridge regression on text statistics, calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import combined, stored, text_slices
from riskloom.llm.words import split_words

STATISTICS = (
    "log_words", "log_chars_per_word", "lower", "upper", "digits", "spaces", "lines", "end_marks", "other_marks",
    "beyond_ascii", "distinct_words", "top_word", "marked_words", "bare_marks",
)
FEATURES, FOLDS, BINS = 256, 5, 2048
RIDGE, WIDTH, SEED = 1e-3, 0.25, 7

_KINDS = np.full(256, 7, np.uint8)  # marks, unless set below
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"()-")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 6


def _statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text, from all of its bytes and words."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    kinds = _KINDS[data]
    shares = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[ends]) / np.maximum(sizes, 1) for k in (0, 1, 2, 3, 4, 5, 7, 6)]
    words, n = split_words(texts), len(texts)
    count = np.bincount(words.rows, minlength=n)
    pairs, times = np.unique(words.rows.astype(np.int64) * len(words.distinct) + words.codes, return_counts=True)
    owner = pairs // max(len(words.distinct), 1)
    most = np.zeros(n)
    np.maximum.at(most, owner, times)
    marked = pc.match_substring_regex(words.distinct, r"[^\w\s.,;:?'\"()-]+$").to_numpy(zero_copy_only=False)
    bare = pc.match_substring_regex(words.distinct, r"^[^\p{L}\p{N}]+$").to_numpy(zero_copy_only=False)
    per_word = [np.bincount(words.rows, weights=flag[words.codes], minlength=n) for flag in (marked, bare)]
    safe = np.maximum(count, 1)
    return np.column_stack([np.log1p(count), np.log1p(sizes / safe), *shares, np.bincount(owner, minlength=n) / safe, most / safe, *(x / safe for x in per_word)])


def text_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and one column per entry of STATISTICS for every row of ``docs``."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = _statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, values.T)], names=["key", *STATISTICS])

    return rows.mapInArrow(measure, f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QualityModel:
    """Scaled statistics to random Fourier features to a ridge score to a probability."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    def features(self, values: np.ndarray) -> np.ndarray:
        """cos(Wx + b) with Gaussian W: inner products approximate a Gaussian kernel."""
        draw = np.random.default_rng(SEED)
        directions = draw.normal(scale=WIDTH, size=(values.shape[1], FEATURES))
        phases = draw.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((values - self.centre) / self.scale, -8, 8)
        return np.column_stack([np.cos(scaled @ directions + phases) * np.sqrt(2 / FEATURES), np.ones(len(values))])

    def score(self, values: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(values), 0.5)
        raw = self.features(values) @ self.weights
        # A hundredth of the raw score keeps the order within a level of the calibration.
        return 0.99 * np.interp(raw, self.raw, self.probability) + 0.01 * np.clip(raw, 0, 1)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS])


def _solve(products: np.ndarray, answers: np.ndarray) -> np.ndarray:
    strength = RIDGE * max(products[-1, -1], 1.0) / FEATURES
    return np.linalg.solve(products + strength * np.eye(len(products)), answers)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fits on rows with ``key``, the STATISTICS and a 0/1 ``label``.

    Each partition sums its part of the normal equations, apart for each of five folds.
    A fold's rows are then scored by the solution of the other four, and an isotonic fit
    over a histogram of those scores gives the calibration. The driver sees only sums
    whose size does not depend on the data. Without labels, every score is 0.5."""
    moments = labelled.agg(*[F.avg(s) for s in STATISTICS], *[F.stddev_pop(s) for s in STATISTICS]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(1), np.ones(1))
    centre, scale = np.split(np.array(moments, float), 2)
    model = QualityModel(centre, np.where(scale > 1e-9, scale, 1.0))
    folded = labelled.withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int"))
    size = FEATURES + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            x, y, fold = model.features(_values(batch)), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for f in range(FOLDS):
                own = x[fold == f]
                sums[f] += own.T @ np.column_stack([own, y[fold == f]])
        yield sums

    sums = combined(folded, equations).reshape(FOLDS, size, size + 1)
    whole = sums.sum(axis=0)
    others = [_solve((whole - s)[:, :-1], (whole - s)[:, -1]) for s in sums]
    model.weights = _solve(whole[:, :-1], whole[:, -1])

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros((2, BINS))
        for batch in batches:
            x, y, fold = model.features(_values(batch)), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            raw = np.einsum("ij,ij->i", x, np.stack(others)[fold])
            place = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
            np.add.at(bins, (0, place), 1.0)
            np.add.at(bins, (1, place), y)
        filled = np.flatnonzero(bins[0])
        yield pa.RecordBatch.from_pydict({"bin": filled, "n": bins[0, filled], "good": bins[1, filled]})

    levels = folded.mapInArrow(held_out, "bin long, n double, good double").groupBy("bin").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    levels = levels.select((F.col("good") / F.col("n")).alias("label"), "n", ((F.col("bin") + 0.5) / BINS * 2 - 0.5).alias("raw"))
    fitted = IsotonicRegression(weightCol="n").fit(VectorAssembler(inputCols=["raw"], outputCol="features").transform(levels))
    model.raw, model.probability = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def score_quality(docs: DataFrame, labels: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: more likely label 1) for every row of ``docs``.

    ``labels`` has columns ``key`` and ``label`` (0 or 1; null labels are left out) for
    some of the documents; a label that repeats counts as its mean. Null and empty texts
    are scored like any other, by statistics that are all 0. Rows that repeat are scored
    each, and null keys are scored but never learned from. An empty table gives no rows."""
    statistics = stored(text_statistics(docs, key, text), "text-statistics")
    known = labels.where("label is not null and key is not null").groupBy("key").agg(F.avg(F.col("label").cast("double")).alias("label"))
    labelled = stored(statistics.join(known, "key"), "labelled-statistics")
    model = fit_quality(labelled)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.score(_values(batch)))], names=["key", "score"])

    return statistics.mapInArrow(apply, f"key {statistics.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
