"""Current state per business key: the latest report wins.

Picking one row per key is written as ``max(struct(order..., row))`` in a plain
``groupBy``. Unlike a ``row_number`` window, the aggregate is combined map-side:
a key reported a million times (a resent file, a hot key) leaves one struct per
key per task before the shuffle instead of sending every row to one task.
Spark runs it as a sort-based aggregate (the buffer is a struct), which spills
to disk rather than failing when a task's keys do not fit in memory. Struct
ordering puts NULL first, so NULL orders lowest; the row's own values break
remaining ties, so the pick is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.hygiene import SOURCE_FILE, quoted


def with_file_time(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``file_modified_at`` (the listing time of each row's file)."""
    times = files.select(
        F.col("file_name").alias(SOURCE_FILE), F.col("modified_at").alias("file_modified_at")
    )
    return rows.join(times, SOURCE_FILE, "left")


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the ``columns`` of the row greatest by ``order``, plus ``extra_aggs``."""
    ordered = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order)],
        F.struct(*[quoted(c) for c in columns]).alias("_row"),
    )
    best = rows.groupBy(*keys).agg(F.max(ordered).alias("_best"), *extra_aggs)
    extra = [c for c in best.columns if c not in set(keys) | {"_best"}]
    return best.select(
        *[F.col("_best._row").getField(c).alias(c) for c in columns if c not in keys],
        *keys,
        *extra,
    )


def reports_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per key, ``latest`` (its greatest row by ``order``) and ``files``, the rows that each file has for it."""
    ordered = F.struct(
        *[c.alias(f"order{i}") for i, c in enumerate(order)], F.struct(*[quoted(c) for c in columns]).alias("row")
    )
    # Dealt by key first, the rows serve both groupings in one shuffle.
    per_file = rows.repartition(*keys).groupBy(*keys, SOURCE_FILE).agg(F.max(ordered).alias("latest"), F.count("*").alias("rows"))
    files = F.map_from_entries(F.collect_list(F.struct(SOURCE_FILE, "rows")))
    return per_file.groupBy(*keys).agg(F.max("latest").alias("latest"), files.alias("files"))


def merge_reports(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two results of :func:`reports_by_key`: matches are replaced, new keys added, others kept.

    What ``batch`` says about a file replaces what ``current`` knew from it, so merging
    the same files again changes nothing.
    """
    old, new = current.alias("old"), batch.alias("new")
    again = F.coalesce(F.array_contains(F.map_keys("new.files"), F.col(f"old.latest.row.{SOURCE_FILE}")), F.lit(False))
    kept = F.map_filter("old.files", lambda name, _: ~F.coalesce(F.map_contains_key("new.files", name), F.lit(False)))
    none = F.create_map().cast("map<string,bigint>")
    return old.join(new, list(keys), "full").select(
        *keys,
        F.when(again, F.col("new.latest")).otherwise(F.greatest("old.latest", "new.latest")).alias("latest"),
        F.map_concat(F.coalesce(kept, none), F.coalesce("new.files", none)).alias("files"),
    )
