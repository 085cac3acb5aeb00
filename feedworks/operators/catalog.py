"""File catalog: routing, header validation and batch ids for a landing listing.

All of this is metadata about files (one row per file), never about rows, so
it stays small even when the feeds hold terabytes; Spark broadcasts it into the
row-level joins only when its measured size is below the broadcast threshold.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.columns import batch_id
from feedworks.operators.feeds import FEEDS, FeedSpec, missing_columns, route_feed
from feedworks.operators.hygiene import SOURCE_FILE


def route_files(files: DataFrame, run_date: _dt.date, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """One row per listed file: its feed (NULL when unrouted) and batch id."""
    return files.select(
        "file_name",
        route_feed("file_name", feeds).alias("feed"),
        batch_id("file_name", run_date).alias("batch_id"),
    )


def file_catalog(files: DataFrame, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """Listing plus ``feed``, ``missing_columns`` and ``valid`` (routed files without an unclosed quote only)."""
    whole = ~F.col("unclosed_quote") if "unclosed_quote" in files.columns else F.lit(True)
    routed = files.withColumn("feed", route_feed("file_name", feeds))
    missing = F.when(F.col("feed").isNotNull(), missing_columns("header_line", "feed"))
    return routed.withColumn("missing_columns", missing).withColumn(
        "valid", F.col("feed").isNotNull() & (F.size("missing_columns") == 0) & whole
    )


def validate_feed_headers(files: DataFrame, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """Routed '.csv' files with the required columns their header lacks."""
    return (
        file_catalog(files, feeds)
        .where(F.col("feed").isNotNull() & F.col("file_name").endswith(".csv"))
        .select("file_name", "feed", "missing_columns", "valid")
    )


def loadable_files(files: DataFrame, feed: str, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """Names (as ``source_file``) of listed files routed to ``feed`` whose header passes."""
    return (
        file_catalog(files, feeds)
        .where((F.col("feed") == feed) & F.col("valid"))
        .select(F.col("file_name").alias(SOURCE_FILE))
    )


def file_times(files: DataFrame) -> DataFrame:
    """``source_file`` with its listing time, to order reports of the same key."""
    return files.select(F.col("file_name").alias(SOURCE_FILE), F.col("modified_at").alias("file_modified_at"))
