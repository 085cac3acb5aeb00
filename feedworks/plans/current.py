"""Keyed current-state tables built from every loaded report.

Shipments, orders and carriers are reported again and again across files; these
plans keep one current row per key, the latest file's report replacing earlier
ones, and count how often each key was reported.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.current_state import latest_by_key, with_file_time
from feedworks.plans.loads import DEFAULT_RUN_DATE, silver_rows
from feedworks.sources.current_table import CurrentTable
from feedworks.sources.landing import Landing, landing_tables
from feedworks.sources.silver import fresh_dir

SHIPMENT_STATE_COLUMNS = [
    "shipment_id", "order_id", "line_no", "product_id", "supplier_id", "carrier_id",
    "warehouse_id", "ship_date", "expected_delivery", "actual_delivery", "quantity_ordered",
    "quantity_shipped", "quantity_delivered", "is_delayed", "delivery_status",
    "effective_delivered_value", "lost_in_transit", "source_file",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "total_amount", "currency", "order_status",
    "priority", "sales_channel", "ship_to_country", "source_file",
]
CARRIER_COLUMNS = [
    "carrier_id", "carrier_name", "transport_mode", "country_code", "is_active", "source_file",
]
POSITION_COLUMNS = [
    "warehouse_id", "product_id", "snapshot_date", "quantity_on_hand", "quantity_reserved",
    "final_quantity_available", "reorder_point", "calculated_inventory_value", "quantity_status",
    "is_below_reorder", "source_file",
]


def shipment_state(landing: Landing, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One row per shipment_id from the latest file; within a file the latest delivery wins."""
    rows = with_file_time(silver_rows(landing, "shipment", run_date), landing.files).where(
        F.col("shipment_id").isNotNull()
    )
    order = [
        F.col("file_modified_at"), F.col("source_file"),
        F.col("actual_delivery"), F.col("quantity_delivered"),
    ]
    state = latest_by_key(
        rows, ["shipment_id"], order, SHIPMENT_STATE_COLUMNS,
        [F.count(F.lit(1)).alias("reports")],
    )
    return state.select(*SHIPMENT_STATE_COLUMNS, "reports")


def changed_shipments(landing: Landing, since: _dt.date, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Current shipments that the files landed from ``since`` on have added or changed.

    The states before and after come from one aggregate, so no two tables are compared.
    """
    rows = with_file_time(silver_rows(landing, "shipment", run_date), landing.files).dropna(subset=["shipment_id"])
    report = F.struct(
        "file_modified_at", "source_file", "actual_delivery", "quantity_delivered", F.struct(*SHIPMENT_STATE_COLUMNS).alias("row")
    )
    earlier = F.col("file_modified_at") < F.lit(since).cast("timestamp_ntz")
    states = rows.groupBy("shipment_id").agg(F.max(report).alias("after"), F.max(F.when(earlier, report)).alias("before"))
    told = [c for c in SHIPMENT_STATE_COLUMNS if c != "source_file"]
    same = F.struct(*[f"after.row.{c}" for c in told]).eqNullSafe(F.struct(*[f"before.row.{c}" for c in told]))
    change = F.when(F.col("before").isNull(), "insert").when(~same, "update").alias("change")
    return states.select(change, *[f"after.row.{c}" for c in told]).where("change IS NOT NULL").select("shipment_id", "change", *told[1:])


def order_state(landing: Landing, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One row per order_id from the latest file; within a file the greatest status wins."""
    rows = with_file_time(silver_rows(landing, "orders", run_date), landing.files).where(
        F.col("order_id").isNotNull()
    )
    order = [F.col("file_modified_at"), F.col("source_file"), F.col("order_status")]
    state = latest_by_key(
        rows, ["order_id"], order, ORDER_COLUMNS, [F.count(F.lit(1)).alias("reports")]
    )
    return state.select(*ORDER_COLUMNS, "reports")


def carrier_state(landing: Landing, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One row per carrier_id from the latest carriers file holding it."""
    rows = with_file_time(silver_rows(landing, "carriers", run_date), landing.files).where(
        F.col("carrier_id").isNotNull()
    )
    order = [F.col("file_modified_at"), F.col("source_file"), F.col("carrier_name")]
    state = latest_by_key(
        rows, ["carrier_id"], order, CARRIER_COLUMNS,
        [F.count_distinct("source_file").alias("versions")],
    )
    return state.select(*CARRIER_COLUMNS, "versions")


def partner_activity(landing: Landing, feed: str, id_col: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per partner id: inactive when any row of its latest master file says not active."""
    rows = with_file_time(silver_rows(landing, feed, run_date), landing.files).where(
        F.col(id_col).isNotNull()
    )
    per_file = rows.groupBy(id_col, "file_modified_at", "source_file").agg(
        F.bool_or(~F.col("is_active")).alias("any_inactive")
    )
    latest = per_file.groupBy(id_col).agg(
        F.max(F.struct("file_modified_at", "source_file", "any_inactive")).alias("_latest")
    )
    return latest.select(id_col, F.col("_latest.any_inactive").alias("inactive"))


def inventory_position(landing: Landing, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Latest snapshot row per (warehouse, product); ties go to the latest file. Keeps category."""
    rows = with_file_time(silver_rows(landing, "inventory", run_date), landing.files).where(
        F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
    )
    order = [F.col("snapshot_date"), F.col("file_modified_at"), F.col("source_file")]
    state = latest_by_key(
        rows, ["warehouse_id", "product_id"], order, POSITION_COLUMNS + ["category"]
    )
    return state.select(*POSITION_COLUMNS, "category")


def _merged(
    landing: Landing, feed: str, key: str, order: list[str], columns: list[str], run_date: _dt.date, state_root: str | None
) -> DataFrame:
    """Merge the silver rows of all loaded files into the feed's table of current rows."""
    spark = landing.files.sparkSession
    path = f"{state_root.rstrip('/')}/{feed}" if state_root else fresh_dir(spark, f"current-{feed}")
    table = CurrentTable(spark, path, [key], [F.col(c) for c in ("file_modified_at", "source_file", *order)], columns)
    table.apply(with_file_time(silver_rows(landing, feed, run_date), landing.files))
    return table.read()


def shipment_latest_state(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
    state_root: str | None = None,
) -> DataFrame:
    """Current row per shipment with the number of reports, merged into the table under ``state_root``."""
    landing = landing_tables(spark, sf_dir, silver_root)
    order = ["actual_delivery", "quantity_delivered"]
    return _merged(landing, "shipment", "shipment_id", order, SHIPMENT_STATE_COLUMNS, run_date, state_root).drop("versions")


def shipment_changes(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
    since: _dt.date = _dt.date(2024, 4, 15),
    changes_path: str | None = None,
) -> DataFrame:
    """Shipments added or changed from ``since`` on, written as a new table for other systems.

    The table goes to ``changes_path``, which must not exist yet, or to a new work folder.
    """
    changes = changed_shipments(landing_tables(spark, sf_dir, silver_root), since, run_date)
    path = changes_path or fresh_dir(spark, "shipment-changes")
    changes.write.parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def order_latest_status(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
    state_root: str | None = None,
) -> DataFrame:
    """Current row per order with the number of reports, merged into the table under ``state_root``."""
    landing = landing_tables(spark, sf_dir, silver_root)
    return _merged(landing, "orders", "order_id", ["order_status"], ORDER_COLUMNS, run_date, state_root).drop("versions")


def carrier_master_current(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
    state_root: str | None = None,
) -> DataFrame:
    """Current carrier records with the number of files that held each carrier."""
    landing = landing_tables(spark, sf_dir, silver_root)
    return _merged(landing, "carriers", "carrier_id", ["carrier_name"], CARRIER_COLUMNS, run_date, state_root).drop("reports")


def latest_inventory_position(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Current stock per warehouse and product from the most recent snapshot reporting it."""
    return inventory_position(landing_tables(spark, sf_dir, silver_root), run_date).drop("category")
