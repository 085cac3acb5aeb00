"""Order intake and stock reports over the current order and inventory state."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.columns import HEALTHY, LOW_QUANTITY, OUT_OF_STOCK, code_key, label_key
from feedworks.operators.current_state import latest_by_key, with_file_time
from feedworks.plans.current import inventory_position, order_state
from feedworks.plans.loads import DEFAULT_RUN_DATE, silver_rows
from feedworks.sources.landing import landing_tables

CANCELLED = "CANCELLED"


def _cancelled():
    return F.count_if(code_key("order_status") == CANCELLED)


def daily_order_intake(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Current orders and order value per order date and unified currency code."""
    o = order_state(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("order_date").isNotNull())
    return o.groupBy("order_date", code_key("currency").alias("currency_code")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("amount"),
        _cancelled().alias("cancelled"),
    )


def order_mix(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Current orders by status and priority exactly as delivered, with each pair's share.

    The share divides by the sum over the aggregated pairs (a handful of rows).
    """
    o = order_state(landing_tables(spark, sf_dir, silver_root), run_date)
    mix = o.groupBy("order_status", "priority").agg(F.count(F.lit(1)).alias("orders"))
    return mix.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def customer_order_summary(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per customer: orders, value, first and last order date and cancellations."""
    o = order_state(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("customer_id").isNotNull())
    return o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        _cancelled().alias("cancelled"),
    )


def reorder_candidates(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Current positions at or below their reorder point, with the shortfall."""
    p = inventory_position(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("is_below_reorder"))
    return p.select(
        "warehouse_id", "product_id", "snapshot_date", "final_quantity_available", "reorder_point",
        (F.col("reorder_point") - F.col("final_quantity_available")).alias("shortfall"),
    )


def stock_status_counts(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per snapshot file: rows by stock status and by reorder flag."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "inventory", run_date)
    st = F.col("quantity_status")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(st == OUT_OF_STOCK).alias("out_of_stock"),
        F.count_if(st == LOW_QUANTITY).alias("low_quantity"),
        F.count_if(st == HEALTHY).alias("healthy"),
        F.count_if(F.col("is_below_reorder")).alias("below_reorder"),
    )


def inventory_value_by_warehouse(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Stock value and units on hand per warehouse and snapshot date."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "inventory", run_date)
    return rows.groupBy("warehouse_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("calculated_inventory_value").alias("valued_rows"),
        F.sum("calculated_inventory_value").alias("stock_value"),
        F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("units_on_hand"),
    )


def inventory_value_by_category(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Current stock value per category, labels unified for case and surrounding spaces."""
    p = inventory_position(landing_tables(spark, sf_dir, silver_root), run_date)
    return p.groupBy(label_key("category").alias("category_key")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("calculated_inventory_value").alias("stock_value"),
        F.count_if(F.col("quantity_status") == OUT_OF_STOCK).alias("out_of_stock"),
    )


def stock_change_between_snapshots(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """On-hand change per warehouse and product from one snapshot date to the next.

    One row per (warehouse, product, date) is kept first (latest file wins), so the
    window sorts at most one row per snapshot date within each pair.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    rows = with_file_time(silver_rows(landing, "inventory", run_date), landing.files).where(
        F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )
    per_day = latest_by_key(
        rows,
        ["warehouse_id", "product_id", "snapshot_date"],
        [F.col("file_modified_at"), F.col("source_file")],
        ["quantity_on_hand"],
    )
    w = Window.partitionBy("warehouse_id", "product_id").orderBy("snapshot_date")
    return per_day.select(
        "warehouse_id", "product_id", "snapshot_date", "quantity_on_hand",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("quantity_on_hand").over(w).alias("previous_on_hand"),
    ).withColumn("change", F.col("quantity_on_hand") - F.col("previous_on_hand"))


def availability_mismatch(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per snapshot file: rows whose reported availability disagrees with on hand minus reserved."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "inventory", run_date)
    rep, calc = F.col("quantity_available"), F.col("calculated_quantity_available")
    mismatch = rep.isNotNull() & calc.isNotNull() & (rep != calc)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("quantity_available").alias("reported_rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
        F.coalesce(F.sum(F.when(mismatch, F.abs(rep - calc))), F.lit(0)).cast("bigint").alias("abs_gap"),
        F.count_if(calc < 0).alias("negative_calc"),
    )


def warehouse_capacity_use(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Units on hand in current positions per warehouse against its stated capacity."""
    landing = landing_tables(spark, sf_dir, silver_root)
    pos = (
        inventory_position(landing, run_date)
        .groupBy("warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("units_on_hand"),
        )
    )
    cap = (
        silver_rows(landing, "warehouse", run_date)
        .where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(F.max("capacity_units").alias("capacity"))
    )
    out = pos.join(cap, "warehouse_id", "full")
    zero = F.lit(0).cast("bigint")
    units = F.coalesce(F.col("units_on_hand"), zero)
    return out.select(
        "warehouse_id",
        F.coalesce(F.col("positions"), zero).alias("positions"),
        units.alias("units_on_hand"),
        "capacity",
        F.when(F.col("capacity") != 0, units / F.col("capacity")).alias("utilisation"),
    )
