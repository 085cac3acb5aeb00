"""Row hygiene shared by every feed cleaner.

The order matters and is part of the contract: empty rows are dropped, then
exact repeats within one file, and only then are blank strings turned into
NULL. Two rows that differ only in blank versus NULL therefore both survive.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions.columns import batch_id, is_blank

SOURCE_FILE = "source_file"


def quoted(name: str) -> Column:
    """Column reference that survives dots and other odd characters in header names."""
    return F.col("`" + name.replace("`", "``") + "`")


def data_columns(df: DataFrame, exclude: Sequence[str] = (SOURCE_FILE,)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def all_null(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when every listed column (default: all but source_file) is NULL."""
    cols = list(columns) if columns is not None else data_columns(df)
    if not cols:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [quoted(c).isNull() for c in cols])


def drop_empty_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows whose data columns are all NULL (NaN is a value, not a NULL)."""
    return df.where(~all_null(df, subset))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct with NULLs equal.

    ``source_file`` is one of the columns, so repeats never collapse across files.
    Spark plans this as a partial aggregate before the exchange, so a file full of
    copies is combined map-side before any row is shuffled.
    """
    return df.dropDuplicates()


def string_columns(df: DataFrame, exclude: Sequence[str] = (SOURCE_FILE,)) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def blank_to_null(df: DataFrame, exclude: Sequence[str] = (SOURCE_FILE,)) -> DataFrame:
    """Empty or all-space strings become NULL; other strings are kept untouched."""
    targets = set(string_columns(df, exclude))
    if not targets:
        return df
    return df.select(
        [
            F.when(~is_blank(quoted(c)), quoted(c)).alias(c) if c in targets else quoted(c)
            for c in df.columns
        ]
    )


def stamp_load_date(df: DataFrame, run_date: _dt.date) -> DataFrame:
    return df.withColumn("load_date", F.lit(run_date).cast("date"))


def stamp_batch(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Adds ``load_date`` and the ``batch_id`` that addresses the file's silver rows."""
    return stamp_load_date(df, run_date).withColumn(
        "batch_id", batch_id(F.col(SOURCE_FILE), run_date)
    )


def basic_clean(df: DataFrame) -> DataFrame:
    """The common prefix of every cleaner: drop empty rows, dedupe per file, blank to NULL."""
    return blank_to_null(dedupe_rows(drop_empty_rows(df)))
