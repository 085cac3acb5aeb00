"""Delivery performance reports over silver shipments and the current shipment state.

All of them are grouped aggregates with map-side combining, so a carrier that
holds a large share of all lines is pre-aggregated in every task before the
shuffle. Joins to master data go through one-row-per-key sides, which Spark
broadcasts when they are small and shuffles otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.columns import FULLY_DELIVERED
from feedworks.plans.current import inventory_position, order_state, partner_activity, shipment_state
from feedworks.plans.loads import DEFAULT_RUN_DATE, feed_input, silver_rows
from feedworks.sources.landing import landing_tables


def _ratio(num, den):
    return F.when(den != 0, num / den)


def _sum0(col):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def shipment_delivery_summary(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Lines, units lost in transit and delivered value per delay flag and delivery status."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "shipment", run_date)
    return rows.groupBy("is_delayed", "delivery_status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("lost_in_transit").cast("bigint").alias("lost_units"),
        F.sum("effective_delivered_value").alias("delivered_value"),
    )


def carrier_on_time(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """On-time, late and early counts and the on-time rate per carrier."""
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date)
    both = F.col("actual_delivery").isNotNull() & F.col("expected_delivery").isNotNull()
    agg = s.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(both).alias("delivered"),
        F.count_if(F.col("actual_delivery") == F.col("expected_delivery")).alias("on_time"),
        F.count_if(F.col("actual_delivery") > F.col("expected_delivery")).alias("late"),
        F.count_if(F.col("actual_delivery") < F.col("expected_delivery")).alias("early"),
    )
    return agg.withColumn("on_time_rate", _ratio(F.col("on_time"), F.col("delivered")))


def carrier_transit_loss(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Units lost (and over-delivered) in transit per carrier and ship month."""
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("ship_date").isNotNull())
    lost = F.col("lost_in_transit")
    return s.groupBy("carrier_id", F.date_format("ship_date", "yyyy-MM").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lost > 0).alias("loss_lines"),
        _sum0(F.when(lost > 0, lost)).alias("lost_units"),
        _sum0(F.when(lost < 0, -lost)).alias("over_units"),
    )


def _fill_rate(s: DataFrame) -> DataFrame:
    agg = s.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity_ordered").alias("ordered_units"),
        _sum0("quantity_delivered").alias("delivered_units"),
        F.count_if(F.col("delivery_status") == FULLY_DELIVERED).alias("full_lines"),
    )
    return agg.withColumn("fill_rate", _ratio(F.col("delivered_units"), F.col("ordered_units")))


def supplier_fill_rate(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Units ordered versus delivered and the share of fully delivered lines per supplier."""
    return _fill_rate(shipment_state(landing_tables(spark, sf_dir, silver_root), run_date))


def supplier_scorecard(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Supplier master with payment days, delivered lines, late share and fill rate."""
    landing = landing_tables(spark, sf_dir, silver_root)
    master = (
        silver_rows(landing, "supplier", run_date)
        .where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.min("supplier_name").alias("supplier_name"), F.min("payment_due").alias("payment_due"))
    )
    s = shipment_state(landing, run_date).where(F.col("supplier_id").isNotNull())
    both = F.col("actual_delivery").isNotNull() & F.col("expected_delivery").isNotNull()
    perf = s.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity_ordered").alias("ordered_units"),
        _sum0("quantity_delivered").alias("delivered_units"),
        F.count_if(both).alias("dated"),
        F.count_if(both & (F.col("actual_delivery") > F.col("expected_delivery"))).alias("late"),
    )
    out = master.join(perf, "supplier_id", "left")
    return out.select(
        "supplier_id",
        "supplier_name",
        "payment_due",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        _ratio(F.col("delivered_units"), F.col("ordered_units")).alias("fill_rate"),
        _ratio(F.col("late"), F.col("dated")).alias("late_share"),
    )


def _delays(spark, sf_dir, run_date, silver_root=None):
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date)
    return s.where(F.col("expected_delivery").isNotNull() & F.col("actual_delivery").isNotNull()).withColumn(
        "delay_days", F.datediff("actual_delivery", "expected_delivery")
    )


def delay_days_distribution(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Histogram of delivery delay in days with each value's share.

    The share's denominator is the sum of the per-value counts, taken over the
    already aggregated histogram (one row per distinct delay), never over lines.
    """
    hist = _delays(spark, sf_dir, run_date, silver_root).groupBy("delay_days").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    return hist.withColumn("share", F.col("lines") / total)


def late_rate_by_weekday(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Share of late deliveries by ISO weekday of shipping (1 = Monday)."""
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(
        F.col("ship_date").isNotNull()
        & F.col("expected_delivery").isNotNull()
        & F.col("actual_delivery").isNotNull()
    )
    agg = s.groupBy(((F.dayofweek("ship_date") + 5) % 7 + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("actual_delivery") > F.col("expected_delivery")).alias("late_lines"),
    )
    return agg.withColumn("late_rate", F.col("late_lines") / F.col("lines"))


def monthly_delivered_value(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Delivered value and units per warehouse and delivery month."""
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("actual_delivery").isNotNull())
    return s.groupBy("warehouse_id", F.date_format("actual_delivery", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity_delivered").alias("delivered_units"),
        F.sum("effective_delivered_value").alias("delivered_value"),
    )


def top_products_by_value(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, k: int = 20,
    silver_root: str | None = None,
) -> DataFrame:
    """The k products with the greatest delivered value (ties: smaller product id first)."""
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(F.col("product_id").isNotNull())
    per = s.groupBy("product_id").agg(
        F.sum("effective_delivered_value").alias("delivered_value"), F.count(F.lit(1)).alias("lines")
    ).where(F.col("delivered_value").isNotNull())
    top = per.orderBy(F.col("delivered_value").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("delivered_value").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "delivered_value", "lines")


def order_delivery_rollup(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per current order: lines, units, undelivered lines and days to the last delivery.

    Shipment lines are aggregated per order before the join, so the join sees one
    row per order on both sides whatever the number of lines.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    per_order = shipment_state(landing, run_date).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity_ordered").alias("ordered_units"),
        _sum0("quantity_delivered").alias("delivered_units"),
        F.count_if(F.col("actual_delivery").isNull()).alias("undelivered_lines"),
        F.max("actual_delivery").alias("last_delivery"),
    )
    orders = order_state(landing, run_date).select("order_id", "order_date")
    out = orders.join(per_order, "order_id", "left")
    zero = F.lit(0).cast("bigint")
    undelivered = F.coalesce(F.col("undelivered_lines"), zero)
    return out.select(
        "order_id",
        "order_date",
        F.coalesce(F.col("lines"), zero).alias("lines"),
        F.coalesce(F.col("ordered_units"), zero).alias("ordered_units"),
        F.coalesce(F.col("delivered_units"), zero).alias("delivered_units"),
        undelivered.alias("undelivered_lines"),
        F.col("last_delivery"),
        F.when(undelivered == 0, F.datediff("last_delivery", "order_date")).alias("days_to_deliver"),
    )


def supplier_lead_time_adherence(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Share of each supplier's delivered lines that arrived within its stated lead time."""
    landing = landing_tables(spark, sf_dir, silver_root)
    lead = (
        silver_rows(landing, "supplier", run_date)
        .where(F.col("supplier_id").isNotNull() & F.col("lead_time_days").isNotNull())
        .groupBy("supplier_id")
        .agg(F.max("lead_time_days").alias("lead_time"))
    )
    orders = order_state(landing, run_date).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    s = (
        shipment_state(landing, run_date)
        .where(F.col("actual_delivery").isNotNull())
        .select("order_id", "supplier_id", "actual_delivery")
        .join(orders, "order_id")
        .join(lead, "supplier_id")
        .withColumn("elapsed", F.datediff("actual_delivery", "order_date"))
    )
    agg = s.groupBy("supplier_id").agg(
        F.first("lead_time").alias("lead_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("elapsed") <= F.col("lead_time")).alias("within_lead"),
        F.avg("elapsed").alias("avg_elapsed"),
    )
    return agg.select(
        "supplier_id", "lead_time", "lines", "within_lead",
        (F.col("within_lead") / F.col("lines")).alias("adherence"), "avg_elapsed",
    )


def in_transit_aging(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, as_of: _dt.date | None = None,
    silver_root: str | None = None,
) -> DataFrame:
    """Undelivered shipments per carrier by how far past their expected date they are."""
    as_of = as_of or run_date
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(
        F.col("actual_delivery").isNull() & F.col("expected_delivery").isNotNull()
    )
    overdue = F.datediff(F.lit(as_of), F.col("expected_delivery"))
    bucket = (
        F.when(overdue <= 0, F.lit("not_due"))
        .when(overdue <= 7, F.lit("1-7"))
        .when(overdue <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )
    return s.groupBy("carrier_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), _sum0("quantity_shipped").alias("units")
    )


def late_arriving_rows(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, lag_days: int = 31,
    silver_root: str | None = None,
) -> DataFrame:
    """Per shipment file: rows reported more than ``lag_days`` after they shipped."""
    landing = landing_tables(spark, sf_dir, silver_root)
    times = landing.files.select(F.col("file_name").alias("source_file"), F.to_date("modified_at").alias("file_date"))
    rows = silver_rows(landing, "shipment", run_date).join(times, "source_file")
    lag = F.datediff("file_date", "ship_date")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > lag_days).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def unit_price_failures(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per shipment file: present price texts that are not numbers."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "shipment", run_date).where(
        F.col("unit_price").isNotNull() & F.col("unit_price_clean").isNull()
    )
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.count_distinct("unit_price").alias("distinct_bad_values"),
        F.min(F.col("unit_price").cast("binary")).cast("string").alias("example_value"),
    )


def referential_integrity(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Per relation: shipment rows whose id matches no master or companion row.

    Each side is reduced to its distinct ids, and shipment ids are reduced to
    (relation, id, rows) before the anti-join, so the join input is one row per id.
    The shipment rows are cleaned once and each row is exploded into its five
    (relation, id) pairs, so one scan and one de-duplication serve every relation.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    ship = silver_rows(landing, "shipment", run_date)
    relations = [
        ("carrier", "carrier_id", "carriers", "carrier_id"),
        ("warehouse", "warehouse_id", "warehouse", "warehouse_id"),
        ("supplier", "supplier_id", "supplier", "supplier_id"),
        ("order", "order_id", "orders", "order_id"),
        ("product", "product_id", "inventory", "product_id"),
    ]
    pairs = F.array(*[F.struct(F.lit(rel).alias("relation"), F.col(col).alias("id")) for rel, col, _, _ in relations])
    ids = ship.select(F.explode(pairs).alias("pair")).select("pair.relation", "pair.id")
    known = None
    for rel, col, feed, other_col in relations:
        # Cleaning never changes which ids a feed holds (it only drops empty rows and
        # repeats, and nulls blank strings), so the id set comes from the loadable rows
        # without the whole-row de-duplication.
        side = feed_input(landing, feed).where(F.col(other_col).isNotNull()).select(
            F.lit(rel).alias("relation"), F.col(other_col).alias("id")
        )
        known = side if known is None else known.unionByName(side)
    per_id = ids.groupBy("relation", "id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_id.where(F.col("id").isNotNull()).join(known.distinct(), ["relation", "id"], "left_anti")
    orphan_stats = orphans.groupBy("relation").agg(
        F.sum("n").cast("bigint").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids")
    )
    nulls = per_id.groupBy("relation").agg(
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids")
    )
    names = spark.createDataFrame([(rel,) for rel, *_ in relations], "relation string")
    out = names.join(nulls, "relation", "left").join(orphan_stats, "relation", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "relation",
        F.coalesce(F.col("orphan_rows"), zero).alias("orphan_rows"),
        F.coalesce(F.col("orphan_ids"), zero).alias("orphan_ids"),
        F.coalesce(F.col("null_ids"), zero).alias("null_ids"),
    )


def inactive_partner_usage(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Shipments handled by carriers or warehouses the current master data marks inactive.

    The shipment rows are cleaned once and each row is exploded into its
    (kind, partner) pairs, so one scan and one aggregation serve both kinds.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    ship = silver_rows(landing, "shipment", run_date)
    partners = (("carrier", "carriers", "carrier_id"), ("warehouse", "warehouse", "warehouse_id"))
    inactive = None
    for kind, feed, col in partners:
        part = partner_activity(landing, feed, col, run_date).where("inactive").select(
            F.lit(kind).alias("kind"), F.col(col).alias("partner_id")
        )
        inactive = part if inactive is None else inactive.unionByName(part)
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("partner_id")) for kind, _, col in partners])
    used = (
        ship.select(F.explode(pairs).alias("pair"), "effective_delivered_value")
        .select("pair.kind", "pair.partner_id", "effective_delivered_value")
        .where(F.col("partner_id").isNotNull())
        .groupBy("kind", "partner_id")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("effective_delivered_value").alias("delivered_value"),
        )
    )
    return used.join(inactive, ["kind", "partner_id"]).select("kind", "partner_id", "shipments", "delivered_value")


def days_of_cover(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Days current stock lasts at the outbound rate of the 28 days up to each snapshot.

    Shipments are first summed per (warehouse, product, ship day), which bounds
    the rows per pair by the number of days, then range-joined to the position.
    """
    landing = landing_tables(spark, sf_dir, silver_root)
    pos = inventory_position(landing, run_date).where(F.col("snapshot_date").isNotNull()).select(
        "warehouse_id", "product_id", "snapshot_date", "final_quantity_available"
    )
    daily = (
        shipment_state(landing, run_date)
        .where(F.col("ship_date").isNotNull() & F.col("quantity_shipped").isNotNull())
        .groupBy("warehouse_id", "product_id", "ship_date")
        .agg(F.sum("quantity_shipped").alias("qty"))
    )
    joined = pos.join(
        daily,
        (pos.warehouse_id == daily.warehouse_id)
        & (pos.product_id == daily.product_id)
        & (daily.ship_date <= pos.snapshot_date)
        & (daily.ship_date >= F.date_sub(pos.snapshot_date, 27)),
        "left",
    )
    agg = joined.groupBy(pos.warehouse_id, pos.product_id, pos.snapshot_date, pos.final_quantity_available).agg(
        F.coalesce(F.sum(daily.qty), F.lit(0)).cast("bigint").alias("shipped_28d")
    )
    rate = F.col("shipped_28d") / F.lit(28.0)
    return agg.select(
        "warehouse_id", "product_id", "snapshot_date", "final_quantity_available", "shipped_28d",
        rate.alias("daily_rate"),
        F.when(rate != 0, F.col("final_quantity_available") / rate).alias("days_of_cover"),
    )
