"""Silver loads: each feed's landing rows cleaned into its silver table.

``silver_rows`` is the building block every report uses. The ``load_*``
functions are the per-feed entry points: they write the feed's silver table (one
Parquet table per feed partitioned by ``source_file``, replacing only the loaded
files' partitions) under ``silver_root``, by default a new work folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.catalog import loadable_files
from feedworks.operators.feeds import FEEDS
from feedworks.sources.landing import REJECTED, Landing, landing_tables
from feedworks.sources.silver import fresh_dir, read_silver, replace_files

# Run date used when a caller does not pass one (the day after the last file of the period).
DEFAULT_RUN_DATE = _dt.date(2024, 7, 3)


def feed_input(landing: Landing, feed: str) -> DataFrame:
    """Raw rows of the listed files routed to ``feed`` whose header has the required columns."""
    raw = landing.rows(feed)
    return raw.join(loadable_files(landing.files, feed), "source_file", "left_semi").select(raw.columns)


def silver_rows(landing: Landing, feed: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Cleaned (silver) rows of one feed for a run on ``run_date``.

    When the landing names a silver folder, the written table is read instead
    (rows keep the load date and batch id of the run that wrote them).
    """
    cleaned = FEEDS[feed].clean(feed_input(landing, feed), run_date)
    if landing.silver_root is None:
        return cleaned
    spark = landing.files.sparkSession
    return read_silver(spark, landing.silver_root, feed, cleaned.schema)


def _load(
    spark: SparkSession, sf_dir: str, feed: str, run_date: _dt.date, silver_root: str | None
) -> DataFrame:
    landing = landing_tables(spark, sf_dir)
    rows = silver_rows(landing, feed, run_date)
    silver_root = silver_root or fresh_dir(spark, "silver")
    replace_files(rows, silver_root, feed, loadable_files(landing.files, feed))
    return read_silver(spark, silver_root, feed, rows.schema)


def load_with_rejects(
    landing: Landing, feed: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load one feed's CSV files and set aside each text that didn't fit its column.

    The silver rows keep undeclared columns, and list their own misfits in ``rejected``. The
    table ``<feed>_rejects`` has a row for each of them: ``column, value, load_date, source_file``.
    Both tables are replaced together, file by file. Returns both as written.
    """
    spark = landing.files.sparkSession
    cleaned = FEEDS[feed].clean(feed_input(landing, feed), run_date)
    rows = cleaned.withColumn(REJECTED, F.coalesce(REJECTED, F.array().cast("array<string>")))
    misfit = F.split("misfit", "=", 2)
    rejects = rows.select(F.explode(REJECTED).alias("misfit"), "load_date", "source_file").select(
        misfit[0].alias("column"), misfit[1].alias("value"), "load_date", "source_file"
    )
    silver_root = silver_root or fresh_dir(spark, "silver")
    files = loadable_files(landing.files, feed)
    for table, part in ((feed, rows), (f"{feed}_rejects", rejects)):
        replace_files(part, silver_root, table, files)
    return read_silver(spark, silver_root, feed, rows.schema), read_silver(spark, silver_root, f"{feed}_rejects", rejects.schema)


def load_carriers(spark, sf_dir, run_date=DEFAULT_RUN_DATE, silver_root=None) -> DataFrame:
    """Carrier master files into silver carriers with a boolean active flag."""
    return _load(spark, sf_dir, "carriers", run_date, silver_root)


def load_warehouses(spark, sf_dir, run_date=DEFAULT_RUN_DATE, silver_root=None) -> DataFrame:
    """Warehouse master into silver with normalised phones and a boolean active flag."""
    return _load(spark, sf_dir, "warehouse", run_date, silver_root)


def load_suppliers(spark, sf_dir, run_date=DEFAULT_RUN_DATE, silver_root=None) -> DataFrame:
    """Supplier master into silver with normalised phones and payment days from terms."""
    return _load(spark, sf_dir, "supplier", run_date, silver_root)


def load_inventory(spark, sf_dir, run_date=DEFAULT_RUN_DATE, silver_root=None) -> DataFrame:
    """Inventory snapshots into silver with availability, value, status and reorder flag."""
    return _load(spark, sf_dir, "inventory", run_date, silver_root)


def load_shipments(spark, sf_dir, run_date=DEFAULT_RUN_DATE, silver_root=None) -> DataFrame:
    """Shipment files into silver with delay flag, delivery status, price, value and loss."""
    return _load(spark, sf_dir, "shipment", run_date, silver_root)


def load_orders(spark, sf_dir, run_date=DEFAULT_RUN_DATE, silver_root=None) -> DataFrame:
    """Order files into silver: empty and repeated rows dropped, blanks NULL, load date stamped."""
    return _load(spark, sf_dir, "orders", run_date, silver_root)
