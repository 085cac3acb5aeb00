"""Tables for analysts built on the current state: shipment facts, product classes, order history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.operators.current_state import with_file_time
from feedworks.operators.hygiene import SOURCE_FILE
from feedworks.plans.current import carrier_state, order_state, shipment_state
from feedworks.plans.loads import DEFAULT_RUN_DATE, silver_rows
from feedworks.sources.landing import Landing, landing_tables
from feedworks.sources.silver import written

FACT_COLUMNS = [
    "shipment_id", "order_id", "line_no", "customer_id", "order_date", "product_id", "supplier_id",
    "supplier_name", "carrier_id", "carrier_name", "warehouse_id", "warehouse_name", "ship_date",
    "actual_delivery", "quantity_delivered", "is_delayed", "delivery_status", "effective_delivered_value",
]
#: Class A holds the products up to 80 % of all delivered value, class B those up to 95 %.
A_PERCENT, B_PERCENT = 80, 95


def _names(landing: Landing, feed: str, id_col: str, name_col: str, run_date: _dt.date) -> DataFrame:
    """One name per id: the greatest that any master row gives it."""
    rows = silver_rows(landing, feed, run_date).where(F.col(id_col).isNotNull())
    return rows.groupBy(id_col).agg(F.max(name_col).alias(name_col))


def shipment_fact(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None
) -> DataFrame:
    """Current shipments with their order, carrier, supplier and warehouse details, as a written table.

    Each lookup has one row per id and is written first, so Spark broadcasts it only
    if it is small and can otherwise split an id that a large share of shipments has.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    lookups = {
        "order_id": order_state(landing, run_date).select("order_id", "customer_id", "order_date"),
        "carrier_id": carrier_state(landing, run_date).select("carrier_id", "carrier_name"),
        "supplier_id": _names(landing, "supplier", "supplier_id", "supplier_name", run_date),
        "warehouse_id": _names(landing, "warehouse", "warehouse_id", "warehouse_name", run_date),
    }
    facts = shipment_state(landing, run_date)
    for id_col, lookup in lookups.items():
        facts = facts.join(written(lookup, f"fact-{id_col}"), id_col, "left")
    return written(facts.select(FACT_COLUMNS), "shipment-fact")


def product_abc_classes(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None
) -> DataFrame:
    """Every product's delivered value, its rank, and its class by the value ranked before it.

    Ranks and running sums are taken within ranges of the value and moved up by what
    the earlier ranges hold, so no task sorts all products.
    """
    shipped = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("product_id").isNotNull())
    cents = F.coalesce(F.col("effective_delivered_value").cast("decimal(20,2)"), F.lit(0))
    values = shipped.groupBy("product_id").agg(F.sum(cents).alias("value"))
    ranges = written(
        values.repartitionByRange(F.desc("value"), F.asc("product_id")).select(
            "product_id", "value", F.greatest("value", F.lit(0)).alias("gain"), F.spark_partition_id().alias("range")
        ),
        "product-values",
    )
    # One row per range from here to the join.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = (
        ranges.groupBy("range")
        .agg(F.count("*").alias("products"), F.sum("gain").alias("gains"))
        .select(
            "range",
            F.coalesce(F.sum("products").over(earlier), F.lit(0)).alias("ranked_before"),
            F.coalesce(F.sum("gains").over(earlier), F.lit(0)).alias("gained_before"),
            F.sum("gains").over(whole).alias("total"),
        )
    )
    within = Window.partitionBy("range").orderBy(F.desc("value"), F.asc("product_id"))
    before = F.col("gained_before") + F.sum("gain").over(within) - F.col("gain")
    ranked = ranges.join(starts, "range").select(
        "product_id", "value", "total", before.alias("before"), (F.col("ranked_before") + F.row_number().over(within)).alias("value_rank")
    )
    below = lambda percent: (F.col("value") > 0) & (F.col("before") * 100 < F.col("total") * percent)
    return ranked.select(
        "product_id",
        F.col("value").cast("double").alias("delivered_value"),
        "value_rank",
        F.when(below(A_PERCENT), "A").when(below(B_PERCENT), "B").otherwise("C").alias("class"),
    )


def order_status_history(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None
) -> DataFrame:
    """Every status an order has had, with the period in which it was current.

    A file reports one status per order, the greatest of its rows. Spelling
    differences in case and outer spaces are no change of status.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    rows = silver_rows(landing, "orders", run_date).where(F.col("order_id").isNotNull())
    reports = with_file_time(rows.groupBy("order_id", SOURCE_FILE).agg(F.max("order_status").alias("status")), landing.files)
    by_file = Window.partitionBy("order_id").orderBy("file_modified_at", SOURCE_FILE)
    is_same = (F.row_number().over(by_file) > 1) & F.lag("status").over(by_file).eqNullSafe(F.col("status"))
    runs = (
        reports.withColumn("status", F.upper(F.trim("status")))
        .withColumn("starts", F.when(is_same, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(by_file))
        .groupBy("order_id", "run")
        .agg(
            F.first("status").alias("status"),
            F.min(F.struct("file_modified_at", SOURCE_FILE)).alias("first"),
            F.count("*").alias("reports"),
        )
    )
    following = F.lead("first.file_modified_at").over(Window.partitionBy("order_id").orderBy("run"))
    return runs.select(
        "order_id", "status", F.col("first.file_modified_at").alias("valid_from"), following.alias("valid_to"),
        F.col(f"first.{SOURCE_FILE}").alias("first_file"), "reports",
    )
