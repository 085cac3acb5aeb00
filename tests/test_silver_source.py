"""Reports read from written silver tables equal the same reports recomputed from raw rows."""

from __future__ import annotations

import uuid

import pytest

from feedworks.plans import approx, current, loads, orders_inventory, quality, shipments, suppliers
from feedworks.sources.silver import work_root
from tests.compare import assert_same_rows

REPORTS = [
    shipments.shipment_delivery_summary,
    shipments.carrier_on_time,
    shipments.supplier_scorecard,
    shipments.days_of_cover,
    shipments.referential_integrity,
    orders_inventory.order_mix,
    orders_inventory.reorder_candidates,
    quality.cross_file_repeats,
    quality.phone_quality,
    current.carrier_master_current,
    approx.approx_products_by_warehouse,
    suppliers.supplier_duplicate_clusters,
]


@pytest.fixture(scope="module")
def silver_root(spark, mid_dir):
    root = f"{work_root(spark)}/silver-source-{uuid.uuid4().hex[:8]}"
    for load in (loads.load_carriers, loads.load_warehouses, loads.load_suppliers,
                 loads.load_inventory, loads.load_shipments, loads.load_orders):
        load(spark, mid_dir, silver_root=root)
    return root


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report_from_silver_tables(spark, mid_dir, silver_root, report):
    fresh = report(spark, mid_dir)
    stored = report(spark, mid_dir, silver_root=silver_root)
    assert stored.columns == fresh.columns
    # Sums of doubles may differ in the last bits with the summation order.
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in fresh.collect()])
