"""Silver sink and the shared work folder.

Each feed's silver table is one Parquet table partitioned by ``source_file``.
Writing uses dynamic partition overwrite, so a load replaces exactly the
partitions of the files it loaded and leaves every other file's rows alone;
re-running a file after a crash replaces what the crashed run wrote.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedworks.operators.hygiene import SOURCE_FILE
from feedworks.sources import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"


def silver_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def save_batch(df: DataFrame, root: str, table: str) -> str:
    """Replace the silver rows of every file present in ``df``; returns the table path."""
    path = silver_path(root, table)
    (
        # Group each file's rows into few output files; adaptive execution splits a
        # file holding a large share of the rows across several writers.
        df.hint("rebalance", SOURCE_FILE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(path)
    )
    return path


def replace_files(df: DataFrame, root: str, table: str, files: DataFrame) -> str:
    """Make the silver rows of ``files(source_file)`` those in ``df``, also where it has none for a file.

    Dynamic overwrite only touches partitions that receive a row. A file that had rows
    and has none now gets its partition overwritten by an empty one, so that no reader
    sees the old rows. Only file names reach the driver, and only files delivered again
    are looked at twice.
    """
    spark, path, prefix = df.sparkSession, silver_path(root, table), f"{SOURCE_FILE}="
    held = {unquote(n.removeprefix(prefix)): n for n in fs.list_names(spark, path) if n.startswith(prefix)}
    save_batch(df, root, table)
    again = files.join(_names(spark, held), SOURCE_FILE, "left_semi").distinct().collect() if held else []
    if again:
        known = _names(spark, [r[SOURCE_FILE] for r in again])
        filled = df.join(known, SOURCE_FILE, "left_semi").select(SOURCE_FILE)
        nothing = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != SOURCE_FILE]))
        for r in known.join(filled, SOURCE_FILE, "left_anti").collect():
            nothing.write.mode("overwrite").parquet(f"{path}/{held[r[SOURCE_FILE]]}")
    return path


def _names(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{SOURCE_FILE} string")


def read_silver(
    spark: SparkSession, root: str, table: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a silver table back; with ``schema`` the columns come back in that order and type.

    Giving the schema keeps ``source_file`` a string even when a file name
    looks like a number, and allows reading a table that has no files yet.
    """
    path = silver_path(root, table)
    if schema is not None and not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if schema is None else df.select(schema.fieldNames())


#: Spark writes these characters of a partition's value as %XX in its folder's name.
_ESCAPED = {*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f"}


def _folder(file_name: str) -> str:
    return f"{SOURCE_FILE}=" + "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in file_name)


def read_silver_files(spark: SparkSession, root: str, table: str, schema: T.StructType, files: Iterable[str]) -> DataFrame:
    """The silver rows of some source files. Only their folders are looked at, however many files the table holds."""
    path = silver_path(root, table)
    folders = [folder for name in dict.fromkeys(files) if fs.exists(spark, folder := f"{path}/{_folder(name)}")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.fieldNames())


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, laptops) a private one is
    made and registered; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="feedworks-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new work folder and read back, so that joins know its real size."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
