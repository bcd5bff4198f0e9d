"""Prepares a document table for training: each stage filters, mixes or places documents.

STAGES lists the stages in order. Each takes the documents that the one before it kept
(doc_id, text, lang, source, n_chars and any further columns) and the folder of tables,
and returns documents again; the last adds each row's shard and slot. ``run`` applies all
of them, storing the result of each in the shared folder. Keys of kept or rejected documents
meet the documents in a shuffle, as a broadcast of them would fill the driver's memory.

Null and empty texts, null ids and repeated rows are allowed at every stage. A document
without an id is known by its text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import fresh_name, stored
from riskloom.llm.decontaminate import contaminated
from riskloom.llm.mixing import mix
from riskloom.llm.quality import score_quality
from riskloom.llm.queries import CURRICULUM, MAX_BITS, QUALITY_THRESHOLD, SHARDS, SHINGLE_WORDS, WORDS, text_size
from riskloom.llm.sharding import shard_in_order
from riskloom.llm.simhash import near_duplicates
from riskloom.sources.tables import read_table


def _identified(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a key that tells apart documents without an id and different texts under one id."""
    key = fresh_name(docs, "document_key")
    return docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))), key


def reject_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, learned from all labels, scores below 0.3.

    Labels are found by id. Null and empty texts are scored like others; rows that repeat go
    or stay together, and another text under the same id is judged by itself."""
    keyed, key = _identified(docs)
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    known = docs.select("doc_id", F.xxhash64("text").alias("content")).join(labels, "doc_id")
    known = known.select(F.struct(F.col("doc_id").alias("id"), "content").alias("key"), "label")
    scores = score_quality(keyed, known, key=key, text="text")
    rejected = stored(scores.where(F.col("score") < QUALITY_THRESHOLD).select(key).distinct(), "rejected-documents")
    return keyed.join(rejected.hint("merge"), key, "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id, then text hash, of every group of near-duplicates.

    Different texts under one id are documents of their own; rows that repeat leave one. Null
    and empty texts have equal fingerprints and so form one group."""
    keyed, key = _identified(docs)
    groups = near_duplicates(keyed, key=key, text="text", words=SHINGLE_WORDS, max_bits=MAX_BITS)
    kept = stored(groups.where(F.col(key) == F.col("component_id")).select(key).distinct(), "kept-documents")
    return keyed.join(kept.hint("merge"), key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item.

    Null and empty texts hold none. Rows that repeat go or stay together, and another text
    under the same id is judged by itself."""
    keyed, key = _identified(docs)
    items = read_table(spark, source_dir, "benchmark")
    leaks = stored(contaminated(keyed, items, key=key, text="text", item_key="item_id", item_text="text").select(key), "leaked-documents")
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or leaves out documents until sources meet their weights, in training order.

    Texts without words take nothing from a target, so they come as often as their source is
    taken whole. Rows that repeat are documents of their own."""
    size = fresh_name(docs, "words")
    sized = docs.withColumn(size, F.regexp_count("text", F.lit(WORDS)))
    return mix(sized, CURRICULUM, size=size, source="source", tie="doc_id").select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot``: eight shards of near equal bytes that keep the order of
    ``docs``, so that reading them one after the other follows the curriculum.

    That order is the place of each row in the stored files. Repeated rows and null or empty
    texts are placed like others."""
    size, file, row = (fresh_name(docs, c) for c in ("bytes", "file", "row"))
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("*", text_size().alias(size), number.alias(file), F.col("_metadata.row_index").alias(row))
    return shard_in_order(placed, SHARDS, size=size, file=file, row=row).drop(size)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``source_dir`` and returns the placed rows."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
