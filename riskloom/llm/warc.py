"""Web archives (WARC 1.1) as a Spark data source, for reading and writing."""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

from riskloom.llm.common import stored

SCHEMA = "type string, record_id string, uri string, refers_to string, payload_digest string, payload binary"
#: Header of each column that predicates can be pushed to.
HEADERS = {
    "type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BATCH_BYTES = 8_000_000


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a local path or a URI."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` after ``register``.

    Option ``path`` names a folder of .warc or .warc.gz files. Writing adds files to it
    and lists them in a commit file; where there are commit files, only listed files are
    read, so leftovers of failed tasks do not count. Option ``compression`` is ``none``
    (the default, which lets readers skip payloads) or ``gzip``, a member per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive folder is only ever appended to; write to a new folder instead")
        return WarcWriter(self.options["path"], self.options.get("compression", "none"))


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[ArchiveFile]:
        fs, path = _store(self.path)
        files = {f.base_name: f.path for f in fs.get_file_info(pafs.FileSelector(path))}
        commits = [p for name, p in files.items() if name.startswith("_commit-")]
        if commits:
            listed = [name for c in commits for name in json.loads(fs.open_input_stream(c).read())]
        else:
            listed = [name for name in files if name.endswith((".warc", ".warc.gz"))]
        return [ArchiveFile(files[name]) for name in sorted(listed)] or [ArchiveFile("")]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for test in self.tests:
            value = headers.get(HEADERS[test.attribute[0]].lower())
            if value is None:
                return False
            if isinstance(test, EqualTo) and value != test.value or isinstance(test, In) and value not in test.value:
                return False
            if isinstance(test, StringStartsWith) and not value.startswith(test.value):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        fs, _ = _store(self.path)
        names = [*HEADERS, "payload"]
        rows: list[tuple] = []
        held = 0
        with fs.open_input_file(partition.path) as raw:
            file = gzip.open(raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
            for headers in _headers(file):
                length = int(headers.get("content-length", 0))
                if not self._wanted(headers):
                    file.seek(length, io.SEEK_CUR)
                    continue
                block = file.read(length)
                if headers.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                rows.append((*(headers.get(h.lower()) for h in HEADERS.values()), block))
                held += len(block) + 500
                if held > BATCH_BYTES:
                    yield _batch(names, rows)
                    rows, held = [], 0
        if rows:
            yield _batch(names, rows)


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary() if n == "payload" else pa.string() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _headers(file) -> Iterator[dict[str, str]]:
    """The headers of each record in turn; the caller reads or skips the block after them."""
    while line := file.readline():
        if not line.strip():
            continue  # the blank lines that end a record
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of an archive record: {line[:80]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, compression: str):
        self.path, self.compression = path, compression

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, path = _store(self.path)
        name = f"part-{uuid.uuid4().hex}.warc" + ".gz" * (self.compression == "gzip")
        out = None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    fs.create_dir(path, recursive=True)
                    out = fs.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(row)
                out.write(gzip.compress(record, 3) if self.compression == "gzip" else record)
        if out is not None:
            out.close()
        return Written(name if out is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        fs, path = _store(self.path)
        fs.create_dir(path, recursive=True)
        name = uuid.uuid4().hex
        with fs.open_output_stream(f"{path}/{name}.tmp") as out:
            out.write(json.dumps([m.file for m in messages if m and m.file]).encode())
        fs.move(f"{path}/{name}.tmp", f"{path}/_commit-{name}.json")

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unlisted, so no reader takes them."""


def _record(row: dict) -> bytes:
    block = b"" if row["payload"] is None else HTTP_HEAD + row["payload"]
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = ["WARC/1.1", f"WARC-Date: {now}", "Content-Type: application/http; msgtype=response"]
    # A line break inside a value would end its header.
    lines += [f"{header}: {' '.join(row[column].split())}" for column, header in HEADERS.items() if row[column] is not None]
    if row["type"] == "revisit":
        lines.append(f"WARC-Profile: {IDENTICAL_PAYLOAD}")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def register(spark: SparkSession) -> None:
    """Makes the ``warc`` format known and lets Spark hand its predicates to it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, page_id: str, url: str, html: str, revisit_bytes: int = 1000) -> DataFrame:
    """Archive records of web pages (columns of ``SCHEMA``), one per row.

    Among pages whose payload is equal and has at least ``revisit_bytes`` bytes, the one
    with the largest id becomes the response and the others revisits of it, without a
    payload. All shorter pages are responses. A null page is an empty payload, a null url
    becomes the record's own id, and other columns are ignored. Rows that repeat an id are
    written each; a null id is written as ``null``."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = rows.where(F.octet_length("payload") >= revisit_bytes)
    copies = long.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(stored(copies, "archive-copies"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("null")), F.lit(">"))

    return rows.select(
        F.when(again, "revisit").otherwise("response").alias("type"),
        name("id").alias("record_id"),
        F.coalesce("uri", name("id")).alias("uri"),
        F.when(again, name("first")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads page archives back: id, payload size and digest, type and the page referred to.

    Sizes and digests are those of the payloads as read; a revisit has its response's, which
    is found by id and digest, so pages that share an id keep their own."""
    def number(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    records = spark.read.format("warc").load(path)
    found = records.where("type = 'response'").select("record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    found = stored(found, "archive-responses")
    known = found.dropDuplicates(["record_id", "payload_digest"])
    again = records.where("type = 'revisit'").select(
        F.col("record_id").alias("own_id"), F.col("refers_to").alias("record_id"), F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"))
    again = again.join(known, ["record_id", "payload_digest"])
    responses = found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    return responses.unionByName(again.select(number("own_id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), number("record_id").alias("refers_to")))
