"""Estimates, samples, clusters and models checked against brute force or their stated laws."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedworks.functions.columns import digit_count
from feedworks.plans import approx, suppliers
from feedworks.plans.current import shipment_state
from feedworks.plans.loads import silver_rows
from feedworks.sources.landing import landing_tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_products_estimate(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    est = {r.warehouse_id: r for r in approx.approx_products_by_warehouse(spark, path).collect()}
    rows = silver_rows(landing_tables(spark, path), "inventory").where(F.col("product_id").isNotNull())
    exact = rows.groupBy("warehouse_id").agg(F.count_distinct("product_id").alias("n"), F.count("*").alias("rows"))
    for r in exact.collect():
        got = est[r.warehouse_id]
        assert got.rows == r.rows
        if r.n < 100:
            assert got.products_estimate == r.n
        else:
            assert abs(got.products_estimate - r.n) <= 0.05 * r.n


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_percentile_ranks(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.carrier_id: r for r in approx.approx_delay_percentiles(spark, path).collect()}
    state = shipment_state(landing_tables(spark, path)).where(
        F.col("expected_delivery").isNotNull() & F.col("actual_delivery").isNotNull()
    )
    delays = defaultdict(list)
    for r in state.select("carrier_id", F.datediff("actual_delivery", "expected_delivery").alias("d")).collect():
        delays[r.carrier_id].append(r.d)
    for carrier, values in delays.items():
        values.sort()
        n = len(values)
        row = got[carrier]
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.product_id: r for r in approx.approx_heavy_products(spark, path).collect()}
    rows = silver_rows(landing_tables(spark, path), "shipment").where(
        F.col("product_id").isNotNull() & F.col("quantity_shipped").isNotNull()
    )
    exact = {r.product_id: r.u for r in rows.groupBy("product_id").agg(F.sum("quantity_shipped").alias("u")).collect()}
    total = sum(exact.values())
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got
    for pid, r in got.items():
        assert exact[pid] >= 0.009 * total
        assert abs(r.units_estimate - exact[pid]) <= 0.001 * total


def test_audit_sample_is_reproducible_and_sized(spark, mid_dir):
    first = sorted(map(tuple, approx.audit_sample(spark, mid_dir, fraction=0.05, seed=3).collect()))
    again = sorted(map(tuple, approx.audit_sample(spark, mid_dir, fraction=0.05, seed=3).collect()))
    other = sorted(map(tuple, approx.audit_sample(spark, mid_dir, fraction=0.05, seed=4).collect()))
    assert first == again
    assert first != other
    per_file = defaultdict(int)
    for r in first:
        per_file[r[1]] += 1
    sizes = silver_rows(landing_tables(spark, mid_dir), "shipment").groupBy("source_file").count().collect()
    for r in sizes:
        expect = 0.05 * r["count"]
        assert abs(per_file[r.source_file] - expect) <= 4 * math.sqrt(expect) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_supplier_clusters_match_union_find(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.supplier_id: (r.cluster_id, r.cluster_size) for r in suppliers.supplier_duplicate_clusters(spark, path).collect()}
    rows = silver_rows(landing_tables(spark, path), "supplier").where(F.col("supplier_id").isNotNull())
    rows = rows.select("supplier_id", "phone", "supplier_name", digit_count("phone").alias("digits")).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows:
        parent.setdefault(r.supplier_id, r.supplier_id)
    for r in rows:
        keys = []
        if r.digits is not None and r.digits >= 7:
            keys.append(("phone", r.phone))
        if r.supplier_name is not None:
            keys.append(("name", r.supplier_name.strip().lower()))
        for k in keys:
            if k in by_key:
                union(by_key[k], r.supplier_id)
            else:
                by_key[k] = r.supplier_id
    members = defaultdict(set)
    for sid in parent:
        members[find(sid)].add(sid)
    assert set(got) == set(parent)
    for sid in parent:
        root = find(sid)
        assert got[sid] == (min(members[root]), len(members[root]))
