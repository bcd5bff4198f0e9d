"""Small file-system helpers over Hadoop's FileSystem API.

They work on any file system the cluster is configured for (HDFS, object stores,
local files), because they go through the session's Hadoop configuration rather
than the local disk of the Spark driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_made: set[str] = set()


def claim(path: str) -> str:
    """Notes that this process is about to make the folder ``path``, and returns it."""
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str) -> bool:
    """Removes a folder that this process made; leaves any other alone and returns False."""
    if path not in _made:
        return False
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
    _made.discard(path)
    return True


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file, creating parent folders; fails if it already exists.

    The text goes to a file with another name first and is then renamed, so a stop
    in between never leaves a file that is empty or cut short."""
    fs, p = _fs_and_path(spark, path)
    _, unfinished = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
    if fs.exists(p):
        raise FileExistsError(path)
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Moves ``src`` to ``dst`` (a file arrival in a watched folder, for instance)."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme included)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())


def signature(spark: SparkSession, path: str) -> str:
    """Size, file count and latest change time of everything under ``path`` (a cheap
    fingerprint that changes when the data there is rewritten)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return f"{path}:absent"
    summary = fs.getContentSummary(p)
    latest = 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        latest = max(latest, int(files.next().getModificationTime()))
    return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{latest}"
