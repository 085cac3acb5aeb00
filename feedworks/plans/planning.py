"""Planning reports: stock that shrank without being shipped, the work warehouses will have, what to
order for them, and which products to store side by side."""

from __future__ import annotations

import datetime as _dt
import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedworks.operators.current_state import latest_by_key, with_file_time
from feedworks.plans.current import inventory_position, shipment_state
from feedworks.plans.loads import DEFAULT_RUN_DATE, silver_rows
from feedworks.sources.landing import Landing, landing_tables
from feedworks.sources.silver import written

#: How many days of the whole network's weekday pattern a warehouse's own days are weighed against.
PRIOR_DAYS = 20


def shrinkage(landing: Landing, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per warehouse, product and snapshot, the units that went missing since the snapshot before.

    Shipments and snapshots of a product stand in one row of dates, so that a running total
    at each snapshot tells what was shipped by then. No shipment is joined to a range of dates.
    """
    place = ["warehouse_id", "product_id"]
    counted = with_file_time(silver_rows(landing, "inventory", run_date), landing.files).dropna(subset=[*place, "snapshot_date"])
    order = [F.col(c) for c in ("file_modified_at", "source_file", "quantity_on_hand")]
    stock = latest_by_key(counted, [*place, "snapshot_date"], order, [*place, "snapshot_date", "quantity_on_hand"]).select(
        *place, F.col("snapshot_date").alias("day"), "quantity_on_hand", F.lit(0).cast("bigint").alias("shipped"), F.lit(True).alias("counted")
    )
    shipped = (
        shipment_state(landing, run_date).dropna(subset=[*place, "ship_date"])
        .groupBy(*place, F.col("ship_date").alias("day")).agg(F.coalesce(F.sum("quantity_shipped"), F.lit(0)).alias("shipped"))
        .select(*place, "day", F.lit(None).cast("int").alias("quantity_on_hand"), "shipped", F.lit(False).alias("counted"))
    )
    # The total includes all shipments of the snapshot's own day.
    by_day = W.partitionBy(*place).orderBy("day").rangeBetween(W.unboundedPreceding, W.currentRow)
    before = W.partitionBy(*place).orderBy("day")
    totals = stock.unionByName(shipped).withColumn("total", F.sum("shipped").over(by_day)).where("counted")
    return (
        totals.select(
            *place, F.col("day").alias("snapshot_date"), F.lag("day").over(before).alias("previous_date"),
            F.lag("quantity_on_hand").over(before).alias("previous_on_hand"), "quantity_on_hand",
            (F.col("total") - F.lag("total").over(before)).alias("shipped_units"),
        )
        .withColumn("missing_units", F.col("previous_on_hand").cast("bigint") - F.col("quantity_on_hand") - F.col("shipped_units"))
        .where("missing_units > 0")
    )


def workload_forecast(lines: DataFrame, first: _dt.date, last: _dt.date, days: int) -> DataFrame:
    """Expected lines per warehouse and day after ``last``, learnt from ``lines(warehouse_id, ship_date)``.

    A warehouse's mean for a weekday is drawn towards its overall mean times the
    weekday's share in the whole network. The fewer days it had, the more so. Days
    without lines count as zero.
    """
    length = (last - first).days + 1
    dates = [(first + _dt.timedelta(days=i)).isoweekday() for i in range(length)]
    past = lines.where(F.col("ship_date").between(F.lit(first), F.lit(last))).dropna(subset=["warehouse_id"])
    # One row per warehouse and weekday.
    counts = past.groupBy("warehouse_id", (F.weekday("ship_date") + 1).alias("weekday")).agg(F.count("*").alias("lines"))
    seen = F.create_map(*[F.lit(v) for d in range(1, 8) for v in (d, dates.count(d))])
    pattern = counts.groupBy("weekday").agg(F.sum("lines").alias("n")).agg(F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("network"))
    own = counts.groupBy("warehouse_id").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "lines"))).alias("own"), F.sum("lines").alias("total")
    )
    network = F.aggregate(F.map_values("network"), F.lit(0).cast("bigint"), lambda a, n: a + n) / length
    share = F.coalesce(F.try_element_at("network", "weekday"), F.lit(0)) / F.greatest(seen[F.col("weekday")], F.lit(1)) / network
    expected = (F.coalesce(F.try_element_at("own", "weekday"), F.lit(0)) + PRIOR_DAYS * F.col("total") / length * share) / (
        seen[F.col("weekday")] + PRIOR_DAYS
    )
    ahead = F.sequence(F.lit(last + _dt.timedelta(days=1)), F.lit(last + _dt.timedelta(days=days)))
    return (
        own.join(F.broadcast(pattern))  # one row
        .withColumn("ship_date", F.explode(ahead))
        .withColumn("weekday", F.weekday("ship_date") + 1)
        .select("warehouse_id", "ship_date", expected.alias("predicted_lines"))
    )


def purchases(landing: Landing, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """What each warehouse must order now, so that its stock is above the reorder point on delivery.

    A product comes from the supplier that ships it most. Until the goods arrive, stock
    goes on falling as in the 28 days up to the snapshot. Without a supplier whose lead time
    is known, it is compared as it stands.
    """
    place = ["warehouse_id", "product_id"]
    needed = [*place, "supplier_id", "ship_date", "quantity_shipped"]
    shipments = written(shipment_state(landing, run_date).where("product_id IS NOT NULL").select(needed), "shipped-products")
    lead = (
        silver_rows(landing, "supplier", run_date).where("supplier_id IS NOT NULL")
        .groupBy("supplier_id").agg(F.max("lead_time_days").alias("lead_time")).where("lead_time >= 0")
    )
    # Of equally busy suppliers the one with the smallest id is greatest here.
    rank = F.struct("lines", (-F.col("supplier_id")).alias("order"), "supplier_id", "lead_time")
    source = (
        shipments.groupBy("product_id", "supplier_id").agg(F.count("*").alias("lines")).join(lead, "supplier_id")
        .groupBy("product_id").agg(F.max(rank).alias("best")).select("product_id", "best.supplier_id", "best.lead_time")
    )
    stock = inventory_position(landing, run_date).dropna(subset=["snapshot_date", "final_quantity_available", "reorder_point"])
    # One row per day at most, so a pair's stock meets no more rows than there are days.
    daily = shipments.groupBy(*place, "ship_date").agg(F.sum("quantity_shipped").alias("units"))
    recent = F.col("ship_date").between(F.date_sub("snapshot_date", 27), F.col("snapshot_date"))
    stock = stock.select(*place, "snapshot_date", "final_quantity_available", "reorder_point")
    shipped = (
        stock.join(daily, place, "left").groupBy(*stock.columns)
        .agg(F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)).alias("shipped_28d"))
    )
    # 28 times the units by which stock will lie below the reorder point, in whole numbers.
    short = F.col("shipped_28d") * F.coalesce("lead_time", F.lit(0)) - 28 * (
        F.col("final_quantity_available").cast("bigint") - F.col("reorder_point")
    )
    return (
        shipped.join(source, "product_id", "left").withColumn("short", short).where("short >= 0")
        .select(
            *place, "final_quantity_available", "reorder_point", "shipped_28d", "supplier_id", "lead_time",
            F.expr("short div 28 + 1").alias("order_quantity"),
        )
    )


def sets_bought_together(lines: DataFrame, min_share: float) -> DataFrame:
    """Sets of two or more products that at least ``min_share`` of all orders hold, with their lift.

    ``lines`` has ``order_id`` and ``product_id``; rows without either are left out.
    """
    baskets = written(lines.dropna().groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items"), "baskets")
    total = baskets.count()
    if not total:
        return baskets.select(F.col("items").alias("products"), F.lit(0).cast("bigint").alias("orders"), F.lit(0.0).alias("lift"))
    least = max(1, math.ceil(Fraction(str(min_share)) * total))
    # The miner rounds its share up to whole orders, so half an order less gives exactly the least count.
    sets = written(FPGrowth(minSupport=(least - 0.5) / total).fit(baskets).freqItemsets, "product-sets")
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    found = sets.where("size(items) > 1").select(F.sort_array("items").alias("products"), F.col("freq").alias("orders"))
    return (
        found.withColumn("item", F.explode("products")).join(single, "item")
        .groupBy("products", "orders").agg((F.col("orders") / total / F.product("share")).alias("lift"))
    )


def replenishment_plan(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None
) -> DataFrame:
    """Purchases due now per warehouse and product."""
    return purchases(landing_tables(spark, sf_dir, silver_root), run_date)


def products_ordered_together(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None, min_share: float = 0.01
) -> DataFrame:
    """Products that are often ordered together, in sets of any size."""
    state = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date)
    return sets_bought_together(state.select("order_id", "product_id"), min_share)


def stock_shrinkage(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, silver_root: str | None = None
) -> DataFrame:
    """Stock that fell between two snapshots by more than was shipped."""
    return shrinkage(landing_tables(spark, sf_dir, silver_root), run_date)


def warehouse_workload_forecast(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
    first: _dt.date = _dt.date(2024, 1, 1),
    last: _dt.date = _dt.date(2024, 5, 31),
    days: int = 28,
) -> DataFrame:
    """Shipment lines each warehouse will send on each of the next ``days`` days."""
    lines = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).select("warehouse_id", "ship_date")
    return workload_forecast(lines, first, last, days)
