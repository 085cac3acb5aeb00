"""Helpers shared by the corpus operators.

Character classes are spelled out because Spark's ``lower`` and ``\\s`` follow
Unicode or regular-expression rules, while the corpus rules here are about
ASCII letters and ASCII white space only.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sources.silver import fresh_dir

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; an empty array for null."""
    return F.coalesce(F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""), F.array().cast("array<string>"))


def row_key(*columns: str) -> Column:
    """One 64-bit key for the rows that are equal in ``columns``.

    It stands in for an id where ids may be null or repeated. Equal rows share a
    key, which is harmless for anything that depends on those columns alone.
    """
    return F.xxhash64(*columns)


def stored(df: DataFrame, purpose: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    That cuts the lineage in a way that survives lost executors, and it gives
    the optimiser the table's real size: a later join broadcasts it only if it is
    below Spark's own threshold, and can split the hot keys of the other side
    otherwise. ``group_rows`` bounds how many rows are read at a time, for rows of
    many megabytes.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    options = {} if group_rows is None else {"parquet.block.row.count.limit": group_rows}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python functions at most ``rows`` rows at a time, in the tables stored meanwhile.

    Both Spark and the Python process hold a whole batch, so rows of many kilobytes
    need far fewer of them than Spark's default.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def held_out(id_col: str, folds: int, fold: int = 2) -> Column:
    """Whether a row is kept out of training; rows without an id are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def slices_by_size(batch: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes in ``column``, a row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    begin = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(begin, begin[1:]):
        if b > a:
            yield batch.slice(a, b - a)
