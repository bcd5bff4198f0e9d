"""The stages of the corpus pipeline on made-up documents with null ids, shared ids and copies."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

WORDS = "the river carries cold water past old mills while people walk along its quiet banks and talk about bread rain work children".split()
ITEM = "which of these seven metals melts first when all are heated slowly in one furnace at noon"


def prose(rng: random.Random, n: int = 60) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """200 labelled documents, half of them junk, and a benchmark of one item."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(rng) if i % 2 else "$$$ " + "".join(rng.choice("x#$%&9 ") for _ in range(300)), "en", f"s{i % 3}", 0) for i in range(200)]
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, fields).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, fields, rng


def test_judged_by_text_not_by_id(spark, source):
    folder, rows, fields, rng = source
    junk = rows[0][1]
    # Texts that share an id with junk or a leak, or have none, are judged by themselves.
    odd = [(42, prose(rng), None, None, None), (0, prose(rng), "en", "s0", 0), (None, None, None, None, None), (None, prose(rng), None, "s1", 0)]
    docs = spark.createDataFrame([r for r in rows if r[0] != 42] + odd + [odd[1]], fields)
    kept = pipeline.reject_low_quality(spark, docs, folder)
    texts = [r.text for r in kept.collect()]
    assert junk not in texts and kept.columns == docs.columns
    assert all(texts.count(t[1]) == n for t, n in zip(odd, (1, 2, texts.count(None), 1)))
    assert {r[1] for r in rows if r[0] % 2} <= set(texts)

    leak = f"{prose(rng)} {ITEM} {prose(rng)}"
    docs = spark.createDataFrame([(1, leak, None, None, None), *odd[:2], (1, "Another text.", None, None, None), *odd[2:]], fields)
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder).collect()
    assert sorted(str(r.text) for r in kept) == sorted(map(str, ["Another text.", *(o[1] for o in odd)]))


def test_shards_follow_the_curriculum(spark, source, scratch):
    folder, rows, fields, rng = source
    docs = spark.createDataFrame([(i, prose(rng, 20 + i % 9), "en", f"s{i % 3}", i) for i in range(900)] + [(7, "same words", "en", "s0", 0)] * 300, fields)
    mixed = pipeline.mix_sources(spark, docs, folder)
    mixed.write.parquet(f"{scratch}/mixed")
    placed = pipeline.place_in_shards(spark, spark.read.parquet(f"{scratch}/mixed"), folder).collect()
    order = [(r.doc_id, r.text) for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert order == [(r.doc_id, r.text) for r in mixed.collect()]
    sizes = [sum(len(r.text) + 1 for r in placed if r.shard == s) for s in range(pipeline.SHARDS)]
    assert max(sizes) - min(sizes) <= 2 * max(len(r.text) for r in placed)
    for s in range(pipeline.SHARDS):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))


def test_a_whole_run(spark, source):
    folder, rows, _, _ = source
    found = pipeline.run(spark, folder)
    assert {"shard", "slot"} <= set(found.columns)
    assert {r.doc_id for r in found.collect()} <= {r[0] for r in rows if r[0] % 2}


def test_kept_documents_are_not_sent_through_the_driver(spark, source, capsys):
    folder, rows, fields, _ = source
    pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, fields), folder).explain()
    assert "Broadcast" not in capsys.readouterr().out
