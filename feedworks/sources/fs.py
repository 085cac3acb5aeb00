"""File-system metadata operations through the session's Hadoop file system.

Only names, times and small markers pass through here, never rows; this keeps
ledger commits and archiving working on any file system Spark can write to
(local, HDFS, object stores) without a second client library.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of ``folder`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def matching_files(spark: SparkSession, folder: str, pattern: str) -> list[tuple[str, str, int, int]]:
    """``(name, path, size, modification time in ms)`` of the files in ``folder`` that match ``pattern``."""
    fs, p, jvm = _fs(spark, folder)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p, pattern)) or []
    return [
        (st.getPath().getName(), st.getPath().toString(), st.getLen(), st.getModificationTime()) for st in found if st.isFile()
    ]


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (creating the parent folder); False when it did not move."""
    fs, sp, jvm = _fs(spark, src)
    dp = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(dp.getParent())
    return bool(fs.rename(sp, dp))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def set_modified(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, p, _ = _fs(spark, path)
    fs.setTimes(p, int(epoch_millis), -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a header-only file)."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
