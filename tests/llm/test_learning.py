"""Quality classifier and language model: held-out results and exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.language_model import _chunk, seat, score_texts
from riskloom.llm.quality import score_quality


def test_quality_separates_held_out_junk(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(draw.randint(20, 60))]
        rows.append((i, " ".join(w.upper() + "!!" if i % 4 == 0 else w for w in words)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (None, "some text"), (1, rows[1][1])], "id int, text string").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(201, None), (None, 0)], "key int, label int")
    scored = score_quality(docs, labels, "id", "text").collect()
    assert len(scored) == 404 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score < 0.3) == (r.id % 4 == 0) for r in scored if r.id is not None and 200 <= r.id < 400)
    assert {r.score for r in score_quality(docs, labels.limit(0), "id", "text").collect()} == {0.5}
    assert score_quality(docs.limit(0), labels, "id", "text").count() == 0


def test_seating_follows_the_exact_distribution():
    """Three customers of one word: tables drawn by the Gibbs step against all seatings."""
    discount, parent, others = 0.5, 0.3, 4.0
    n = 40_000
    drawn = seat(np.random.default_rng(0), np.full(n, 3.0), np.full(n, others), np.full(n, parent), discount)
    new = [(1 + discount * (others + t)) * parent for t in range(3)]
    ways = [new[0] * (1 - discount) * (2 - discount), new[0] * new[1] * (1 - discount + 2 - 2 * discount), new[0] * new[1] * new[2]]
    for t, way in enumerate(ways):
        assert (drawn == t + 1).mean() == pytest.approx(way / sum(ways), abs=0.01)


def test_language_model_counts_and_beats_unigrams(spark, scratch):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(("the cat sat", "a dog ran", "The bird  flew\n")) for _ in range(draw.randint(1, 30))) for _ in range(200)]
    rows = [(i, t, i % 5 > 0) for i, t in enumerate(texts)] + [(500, None, True), (501, "", None), (502, "unseen words", False), (503, texts[1], True), (503, texts[1], True), (None, "the cat", False)]
    spark.createDataFrame(rows, "id int, text string, training boolean").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for _, t, training in rows if training for w in split(t))
    total = sum(counts.values())
    found = score_texts(docs, "id", "text", "training").collect()
    assert len(found) == len(rows)
    wanted = {i: split(t) for i, t, _ in rows}
    for r in found:
        words = wanted[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held_out = [r for r in found if r.id is not None and r.id < 200 and r.id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert score_texts(docs.limit(0), "id", "text", "training").count() == 0
    nothing = score_texts(docs.withColumn("training", F.lit(False)), "id", "text", "training")
    assert {(r.n_known, r.train_tokens) for r in nothing.collect()} == {(0, 0)}


def test_every_context_has_its_own_restaurant(spark, scratch):
    """Made-up words: each of 150,000 is always followed by its own next word, so pairs can be learned."""
    pairs = [f"a{i} b{i}" for i in range(150_000)]
    texts = [" ".join(pairs[i : i + 1000] * 3) for i in range(0, len(pairs), 1000)]
    spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "id int, text string, training boolean").repartition(4).write.parquet(f"{scratch}/docs")
    found = score_texts(spark.read.parquet(f"{scratch}/docs"), "id", "text", "training").agg(F.sum("score"), F.sum("n_tokens")).first()
    assert found[0] / found[1] > -0.4


def test_a_frequent_word_is_dealt_over_blocks():
    """Made-up words: one word follows 20,000 others, and one comes before as many."""
    text = " ".join(f"the w{i} of" for i in range(20_000))
    chunk = _chunk(pa.array([text]), np.ones(1), 8)
    for names in (chunk.words, chunk.contexts):
        hashes, counts = np.unique(names, return_counts=True)
        frequent = names == hashes[counts.argmax()]
        assert np.bincount(chunk.blocks[frequent]).max() < 0.2 * frequent.sum()
