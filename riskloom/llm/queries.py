"""Jobs that apply the text operators to a folder of tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.llm.decontaminate import contaminated
from riskloom.llm.exact_search import top_k
from riskloom.llm.language_model import score_texts
from riskloom.llm.mixing import plan_mix, training_stream
from riskloom.llm.packing import pack
from riskloom.llm.quality import score_quality
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.vector_codes import compress
from riskloom.llm.warc import archive_report, page_records, register
from riskloom.session import run_dir
from riskloom.sources.tables import read_table

#: Words are runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Weight and tilt of the sources in turn: the heaviest come early in training, the lightest late.
CURRICULUM = ((5.0, -0.5), (2.0, 0.0), (1.0, 0.5))
SHARDS = 8


QUALITY_THRESHOLD = 0.3
#: Words of a shingle and differing bits of near-duplicate fingerprints.
SHINGLE_WORDS, MAX_BITS = 3, 2


def share_of_ids(parts: int):
    """Splits documents by a checksum of their id, the same way in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_size():
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and when, read
    from the training stream that the mix makes."""
    docs = read_table(spark, source_dir, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", words.alias("size"), F.monotonically_increasing_id().alias("row"))
    plan = stored(plan_mix(stored(rows, "document-words"), CURRICULUM, size="size", source="source", tie="doc_id"), "mix-plan")
    stream = stored(training_stream(plan.select("doc_id", "row", "size", "positions"), tie="doc_id"), "training-stream")
    takes = stream.groupBy("row").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("position")).alias("positions"))
    mixed = plan.drop("taken", "positions").join(takes.hint("merge"), "row", "left")
    never = F.array().cast("array<double>")
    return mixed.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", F.coalesce("positions", never).alias("positions"))


def token_counts(spark: SparkSession, source_dir: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    rows = count_tokens(docs, vocabulary, text="text")
    return rows.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_windows(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each stretch of every document lies in training windows of 4,096 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    pieces = pack(docs, vocabulary, text="text", source="source", end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(share_of_ids(5) != 0)
    scores = score_quality(docs, labels.select(F.col("doc_id").alias("key"), F.col("quality").alias("label")), key="doc_id", text="text")
    good = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select("doc_id", (share_of_ids(5) == 0).alias("held_out"), "score", good.alias("predicted"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    docs, items = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    return contaminated(docs, items, key="doc_id", text="text", item_key="item_id", item_text="text")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    docs = read_table(spark, source_dir, "documents")
    found = near_duplicates(docs, key="doc_id", text="text", words=SHINGLE_WORDS, max_bits=MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def is_finite(vector: str):
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors, with their errors and a digest of the codebooks."""
    vectors = read_table(spark, source_dir, "embeddings").where(is_finite("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096))
    rows = stored(vectors.select("vec_id", "label", whole.alias("vector")), "whole-vectors")
    codes, codebooks = compress(rows, key="vec_id", vector="vector", parts=8, entries=16, rounds=6)
    codes = stored(codes.drop("vector"), "vector-codes")
    # One row per label; stored, so that Spark knows its size when it picks the join.
    labels = stored(codes.groupBy(F.struct("label").alias("known")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["known.label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, source_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    items = vectors.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k(items.where("id % 50 = 0"), items, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and reports what they hold."""
    register(spark)
    folder = f"{run_dir(spark, 'page-archive')}/warc"
    records = page_records(read_table(spark, source_dir, "pages"), page_id="page_id", url="url", html="html")
    records.write.format("warc").mode("append").save(folder)
    return archive_report(spark, folder)


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a language model finds each document; a seventh of them is not learned from."""
    held_out = share_of_ids(7) == 2
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = score_texts(docs, key="doc_id", text="text", training="training")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
