"""Supplier master reports that link records of the same firm."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.columns import digit_count, label_key
from feedworks.operators.components import connected_components
from feedworks.plans.loads import DEFAULT_RUN_DATE, silver_rows
from feedworks.sources.landing import landing_tables

MIN_PHONE_DIGITS = 7


def supplier_duplicate_clusters(
    spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE,
    silver_root: str | None = None,
) -> DataFrame:
    """Supplier ids grouped into firms linked by a shared usable phone or normalised name."""
    rows = silver_rows(landing_tables(spark, sf_dir, silver_root), "supplier", run_date).where(
        F.col("supplier_id").isNotNull()
    )
    phone_keys = rows.where(digit_count("phone") >= MIN_PHONE_DIGITS).select(
        F.col("supplier_id").alias("node"), F.concat(F.lit("phone:"), F.col("phone")).alias("key")
    )
    name = label_key("supplier_name")
    name_keys = rows.where(name.isNotNull()).select(
        F.col("supplier_id").alias("node"), F.concat(F.lit("name:"), name).alias("key")
    )
    # Every supplier gets a key of its own so that unlinked suppliers are labelled too.
    self_keys = rows.select(
        F.col("supplier_id").alias("node"), F.concat(F.lit("id:"), F.col("supplier_id").cast("string")).alias("key")
    )
    labels = connected_components(phone_keys.unionByName(name_keys).unionByName(self_keys))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("supplier_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
