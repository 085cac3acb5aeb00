"""Data-quality reports over what cleaning keeps, drops and changes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.columns import digit_count, is_blank
from feedworks.operators.feeds import FEEDS
from feedworks.operators.hygiene import (
    SOURCE_FILE,
    blank_to_null,
    dedupe_rows,
    drop_empty_rows,
    quoted,
    string_columns,
)
from feedworks.plans.loads import DEFAULT_RUN_DATE, feed_input, silver_rows
from feedworks.sources.landing import landing_tables


def silver_volume_by_batch(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Silver rows and files per feed and batch id."""
    landing = landing_tables(spark, sf_dir, silver_root)
    out = None
    for name in FEEDS:
        part = silver_rows(landing, name, run_date).select(F.lit(name).alias("feed"), "batch_id", SOURCE_FILE)
        out = part if out is None else out.unionByName(part)
    return out.groupBy("feed", "batch_id").agg(
        F.count_distinct(SOURCE_FILE).alias("files"), F.count(F.lit(1)).alias("rows")
    )


def column_null_profile(
    spark: SparkSession,
    sf_dir: str,
    silver_root: str | None = None,
) -> DataFrame:
    """Per feed and input column: kept rows, NULLs after blank-to-NULL, and blanks among them.

    One aggregate per feed computes every column's counts in a single pass over
    the kept rows; the per-column rows come from unpivoting that one-row result.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    out = None
    for name in FEEDS:
        kept = dedupe_rows(drop_empty_rows(feed_input(landing, name)))
        cols = [c for c in kept.columns if c != SOURCE_FILE]
        strings = {f.name for f in kept.schema.fields if f.dataType.typeName() == "string"}
        aggs = [F.count(F.lit(1)).alias("clean_rows")]
        for i, c in enumerate(cols):
            blank = is_blank(quoted(c)) if c in strings else F.lit(False)
            aggs.append(F.count_if(quoted(c).isNull() | blank).alias(f"n{i}"))
            aggs.append(F.count_if(blank).alias(f"b{i}"))
        wide = kept.agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_values"), F.col(f"b{i}").alias("blank_values"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
        part = wide.select(F.lit(name).alias("feed"), "clean_rows", stack).select(
            "feed", "s.column_name", "clean_rows", "s.null_values", "s.blank_values"
        )
        out = part if out is None else out.unionByName(part)
    return out


def cross_file_repeats(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per feed: kept rows whose data also arrived in another file (resends, overlaps).

    Rows are compared by the columns as delivered, with blanks as NULL, so it needs the
    landing rows even where silver tables exist: those hold derived flags and phones.
    One shuffle brings equal rows together, and repeats within a file are combined before it.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    out = None
    for name in FEEDS:
        delivered = drop_empty_rows(feed_input(landing, name))
        # Rows of a file that differ only in their blanks are all kept, so the blanks tell them apart.
        blanks = F.array(*[F.when(is_blank(quoted(c)), quoted(c)) for c in string_columns(delivered)])
        rows = blank_to_null(delivered.withColumn("_blanks", blanks))
        data = [quoted(c) for c in rows.columns if c not in (SOURCE_FILE, "_blanks")]
        groups = (
            rows.groupBy(*data)
            .agg(F.collect_set(F.struct(SOURCE_FILE, "_blanks")).alias("kept"))
            .select(F.size("kept").cast("bigint").alias("copies"), F.array_distinct(f"kept.{SOURCE_FILE}").alias("files"))
            .where(F.size("files") >= 2)
            .select("copies", F.posexplode("files").alias("nth", "file"))
        )
        part = groups.agg(
            F.count_if(F.col("nth") == 0).alias("repeated_groups"),
            F.coalesce(F.sum(F.when(F.col("nth") == 0, F.col("copies"))), F.lit(0)).alias("repeated_rows"),
            F.count_distinct("file").alias("files_involved"),
        ).select(F.lit(name).alias("feed"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def phone_quality(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """How usable normalised warehouse and supplier phones are."""
    landing = landing_tables(spark, sf_dir, silver_root)
    out = None
    for source, feed in (("warehouse", "warehouse"), ("supplier", "supplier")):
        rows = silver_rows(landing, feed, run_date)
        digits = digit_count("phone")
        part = rows.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("phone").isNull()).alias("null_phone"),
            F.count_if(F.col("phone") == "").alias("empty_phone"),
            F.count_if((digits >= 1) & (digits <= 6)).alias("short_phone"),
            F.count_if(digits >= 7).alias("usable_phone"),
        ).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def payment_terms_parse(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Each distinct payment-terms text with its parsed payment days and supplier rows."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "supplier", run_date)
    return rows.groupBy("payment_terms").agg(
        F.max("payment_due").alias("payment_due"), F.count(F.lit(1)).alias("suppliers")
    )
