"""Approximate and sampled reports: sketches that stay cheap on every row ever loaded.

Distinct counts use mergeable HyperLogLog sketches (built map-side, merged after
the shuffle); percentiles use Spark's Greenwald-Khanna summaries. Both keep a
fixed-size state per group, so a group holding a third of all rows costs the
same memory as a small one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.hygiene import SOURCE_FILE, quoted
from feedworks.plans.current import shipment_state
from feedworks.plans.loads import DEFAULT_RUN_DATE, silver_rows
from feedworks.sources.landing import landing_tables
from feedworks.sources.silver import work_root

# log2 of HyperLogLog buckets: 2^14 buckets give about 0.8 % relative standard error;
# below a few thousand distinct values the sketch keeps exact coupons.
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_products_by_warehouse(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Estimated distinct products per warehouse over every loaded snapshot row."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "inventory", run_date).where(
        F.col("product_id").isNotNull()
    )
    agg = rows.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("product_id", HLL_LG_K).alias("sketch"),
    )
    return agg.select(
        "warehouse_id", "rows", F.hll_sketch_estimate("sketch").cast("double").alias("products_estimate")
    )


def approx_delay_percentiles(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery delay per carrier."""
    s = shipment_state(landing_tables(spark, sf_dir, silver_root), run_date).where(
        F.col("expected_delivery").isNotNull() & F.col("actual_delivery").isNotNull()
    )
    delay = F.datediff("actual_delivery", "expected_delivery")
    agg = s.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "carrier_id",
        "lines",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p90"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def approx_heavy_products(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, min_share: float = 0.01,
    silver_root: str | None = None,
) -> DataFrame:
    """Products shipping at least ``min_share`` of all units.

    Units are summed per product with map-side combining, which is exact and
    holds one counter per product per task; the grand total is the sum of the
    stored product totals, so the shipment rows are read once. Exact sums meet any error bound a counting
    sketch would promise, without its false positives.
    """
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "shipment", run_date).where(
        F.col("product_id").isNotNull() & F.col("quantity_shipped").isNotNull()
    )
    per_product = rows.groupBy("product_id").agg(F.sum("quantity_shipped").cast("bigint").alias("units_estimate"))
    work_root(spark)
    per_product = per_product.checkpoint()
    total = per_product.agg(F.sum("units_estimate")).first()[0] or 0
    if total <= 0:
        return per_product.where(F.lit(False)).select(
            "product_id", "units_estimate", F.lit(None).cast("double").alias("share_estimate")
        )
    return per_product.where(F.col("units_estimate") >= F.lit(min_share * total)).select(
        "product_id", "units_estimate", (F.col("units_estimate") / F.lit(float(total))).alias("share_estimate")
    )


def audit_sample(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    fraction: float = 0.01,
    seed: int = 17,
    silver_root: str | None = None,
) -> DataFrame:
    """Reproducible per-file sample of silver shipment rows for manual audit.

    A row is kept when a 64-bit hash of (seed, file, row content) falls below
    ``fraction`` of the hash range: independent per row, identical on every rerun,
    and decided inside the scan with no shuffle.
    """
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "shipment", run_date)
    content = [quoted(c) for c in rows.columns if c not in (SOURCE_FILE, "load_date", "batch_id")]
    h = F.xxhash64(F.lit(seed), F.col(SOURCE_FILE), *content)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return rows.where(unit < F.lit(fraction)).select("shipment_id", SOURCE_FILE, "is_delayed", "delivery_status")
