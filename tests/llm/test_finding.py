"""Near-duplicates, benchmark passages, nearest vectors and web archives against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from riskloom.llm.components import component_roots
from riskloom.llm.decontaminate import contaminated
from riskloom.llm.exact_search import top_k
from riskloom.llm.simhash import fingerprints, near_duplicates, near_links
from riskloom.llm.warc import archive_report, page_records, register


def test_links_are_all_pairs_within_the_distance(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1, 2**63}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in draw.sample(range(64), k)) for k in (1, 2, 3, 4)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (0, 2, 3):
        want = {(a, b) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        assert {tuple(r) for r in near_links(table, bits).collect()} == want


def test_links_of_a_small_table_are_not_sent_through_the_driver(spark, capsys):
    near_links(spark.range(8).select(F.col("id").alias("fingerprint")), 2).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(259, 300), (5, 5)]
    roots = {r.a: r.b for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in [*range(200, 260), 300]}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_and_groups_of_copies(spark):
    texts = {1: "A b\tc d e", 2: "a B c D e", 3: "one two", 4: "", 5: None, 6: "other words stand here now", 9: "one two"}
    docs = spark.createDataFrame([*texts.items(), (None, "one two")], "id int, text string").withColumn("fingerprint", F.lit("own"))

    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.key: r.fingerprint % 2**64 for r in fingerprints(docs, "id", "text", 3).collect()}
    assert {i: found[i] for i in texts} == {i: brute(t) for i, t in texts.items()}
    groups = {r.id: r.component_id for r in near_duplicates(docs, "id", "text", 3, 2).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 9: 3, None: 3}
    assert near_duplicates(docs.limit(0), "id", "text", 3, 2).count() == 0


def test_texts_that_share_an_id_are_kept(spark):
    """Made-up texts: one id stands for two documents, one of which has copies."""
    first, second = "one two three four five six seven", "other words stand here now and then"
    docs = spark.createDataFrame([(1, first), (1, second), (1, first), (2, first), (None, None), (2, second)], "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, first), (1, second), (None, None)]


def test_benchmark_passages_with_replaced_words(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    item, short = [word() for _ in range(40)], [word() for _ in range(6)]
    replaced = [word() if i % 5 == 4 else w for i, w in enumerate(item)]
    around = [word() for _ in range(30)]
    texts = {
        1: " ".join(around + item + around), 2: ", ".join(around + replaced).upper(), 3: " ".join(around), 4: None, 5: "",
        6: " ".join(around + item[:8] + around), 7: " ".join(around + short), 8: " ".join(item[10:30]), 9: "- - -",
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, texts[1])], "id int, text string").withColumn("words", F.lit(1))
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short)), (12, None), (13, "too short"), (14, " ".join(item)), (None, texts[3])], "item int, body string")
    found = {r.id: (r.matched_items, r.matched_item, r.matched_words) for r in contaminated(docs, items, "id", "text", "item", "body").collect()}
    assert found == {1: (2, 10, 40), 2: (2, 10, 32), 7: (1, 11, 6), 8: (2, 10, 20)}
    assert contaminated(docs, items.limit(0), "id", "text", "item", "body").count() == 0
    assert contaminated(docs.limit(0), items, "id", "text", "item", "body").count() == 0


def test_benchmark_items_with_words_replaced_anywhere(spark):
    """Made-up words: a short item with any two words replaced, and a long one with every fourth."""
    item, long = [f"w{i}" for i in range(15)], [f"v{i}" for i in range(60)]
    texts = [["x"] * 9 + ["y" if i in pair else w for i, w in enumerate(item)] + ["x"] * 9 for pair in itertools.combinations(range(15), 2)]
    texts.append(["y" if i % 4 == 3 else w for i, w in enumerate(long)])
    texts.append(["y" if i % 4 == 3 else w for i, w in enumerate(long[:24])])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, item[:9], long[:11]])], "id int, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item int, body string")
    found = {r.id: (r.matched_item, r.matched_words) for r in contaminated(docs, items, "id", "text", "item", "body").collect()}
    assert found == {i: (1, 13) for i in range(105)} | {105: (2, 45), 106: (2, 18)}


def test_texts_that_repeat_a_word(spark):
    """One word 60,000 times over, as a text and 30 times as an item: every place is a hit."""
    docs = spark.createDataFrame([(1, "same " * 60_000), (2, "same " * 20 + "other words"), (3, "other words")], "id int, text string")
    items = spark.createDataFrame([(7, "same " * 30)], "item int, body string")
    assert {tuple(r) for r in contaminated(docs, items, "id", "text", "item", "body").collect()} == {(1, 1, 7, 30), (2, 1, 7, 20)}


def test_top_k_equals_all_products(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(700, 12)) * draw.exponential(40, (700, 1))).astype(int)
    vectors[50:90] = vectors[50]  # a group of equal vectors: ties go to the smaller id
    items = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1, None]), (903, [1, 2]), (904, [3, 4]), (None, [1, 2])]
    table = spark.createDataFrame(items, "id long, vector array<long>")
    want = set()
    for q in (*range(0, 700, 35), 52):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:4]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    queries = table.where("id = 52 or id = 903 or (id < 700 and id % 35 = 0)")
    found = {tuple(r) for r in top_k(queries.union(queries), table, 4).collect()}
    assert found == want | {(903, 1, 904, 11)}
    assert top_k(queries, table.limit(0), 4).count() == 0


def test_archives_hold_what_was_written(spark, scratch):
    register(spark)
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = {1: long, 2: "", 3: long, 4: None, 5: "short", 6: "short", 7: long, 8: "x" * 1000}
    rows = spark.createDataFrame([(i, None if i == 5 else f"http://a/{i}\nb", h) for i, h in pages.items()], "id int, url string, html string").withColumn("digest", F.lit(1))
    records = page_records(rows, "id", "url", "html")
    for kind in ("none", "gzip"):
        records.write.format("warc").option("compression", kind).mode("append").save(f"{scratch}/{kind}")
        found = {r.page_id: r for r in archive_report(spark, f"{scratch}/{kind}").collect()}
        assert {i: r.payload_bytes for i, r in found.items()} == {i: len((h or "").encode()) for i, h in pages.items()}
        assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 7, 3: 7}
        back = spark.read.format("warc").load(f"{scratch}/{kind}")
        picked = back.where("record_id = '<urn:page:7>' and type = 'response'").collect()
        assert [bytes(r.payload).decode() for r in picked] == [long] and picked[0].uri == "http://a/7 b"
    assert b"WARC-Profile: http" in b"".join(p.read_bytes() for p in Path(f"{scratch}/none").glob("*.warc"))
    records.limit(0).write.format("warc").mode("append").save(f"{scratch}/empty")
    assert archive_report(spark, f"{scratch}/empty").count() == 0


def test_pages_that_share_an_id_keep_their_own_payload(spark, scratch):
    register(spark)
    first, second = "a" * 1000, "b" * 1200
    pages = [(1, first), (1, second), (1, second), (2, first), (3, second), (3, "short")]
    rows = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in pages], "id int, url string, html string")
    page_records(rows, "id", "url", "html").write.format("warc").mode("append").save(f"{scratch}/shared")
    found = [(r.page_id, r.payload_digest, r.refers_to) for r in archive_report(spark, f"{scratch}/shared").collect()]
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    refers = {(1, first): 2, (1, second): 3}
    assert sorted(found, key=str) == sorted(((i, digest(h), refers.get((i, h))) for i, h in pages), key=str)
