"""Cleaning rules on small hand-built rows, including odd ones, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions import columns as fc
from feedworks.operators.catalog import file_catalog, route_files
from feedworks.operators.feeds import FEEDS

RUN = dt.date(2024, 7, 3)


def _with_source(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("source_file", T.StringType())])


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_routing_and_batch_ids(spark, ansi):
    names = [
        ("carriers.csv", "carriers", "20240703"),
        ("carriers.csv_1.csv", "carriers", "1"),
        ("carriers_20240105.csv", None, "20240105"),
        ("orders.csv", None, "20240703"),
        ("Orders_x_1.csv", None, "1"),
        ("orders_nor00_0042.csv", "orders", "0042"),
        ("orders_nor00 20240508.csv", "orders", "20240703"),
        ("shipments_a_20240130_resend.csv", "shipment", "20240703"),
        ("shipments_a_20240131.CSV", None, "20240703"),
        ("inventory_snapshot_x_20240331.csv.tmp", None, "20240703"),
        ("_inventory_snapshot_nor00.csv", None, "20240703"),
        ("warehouses.csv", "warehouse", "20240703"),
        ("suppliers.csv_2.csv", "supplier", "2"),
    ]
    files = spark.createDataFrame([(n,) for n, _, _ in names], "file_name string")
    got = {r.file_name: (r.feed, r.batch_id) for r in route_files(files, RUN).collect()}
    for n, feed, batch in names:
        assert got[n] == (feed, batch), n


def test_header_check(spark):
    bom = "\ufeff"
    files = spark.createDataFrame(
        [
            ("shipments_a_1.csv", "shipment_id,expected_delivery,actual_delivery,quantity_ordered,"
             "quantity_shipped,quantity_delivered,tracking_number"),
            ("carriers.csv", bom + "is_active,carrier_id"),
            ("orders_a_1.csv", None),
            ("warehouses.csv", None),
            ("suppliers.csv", "supplier_id, phone,payment_terms"),
        ],
        "file_name string, header_line string",
    )
    got = {r.file_name: (r.missing_columns, r.valid) for r in file_catalog(files).collect()}
    assert got["shipments_a_1.csv"] == (["unit_price"], False)
    assert got["carriers.csv"] == ([], True)
    assert got["orders_a_1.csv"] == ([], True)
    assert got["warehouses.csv"] == (["is_active", "phone"], False)
    assert got["suppliers.csv"] == (["phone"], False)


def test_shipment_rules(spark, ansi):
    d = dt.date
    schema = _with_source(FEEDS["shipment"].schema)
    base = dict(shipment_id=1, order_id=1, line_no=1, product_id=1, supplier_id=1, carrier_id=1,
                warehouse_id=1, ship_date=d(2024, 1, 1), tracking_number="T", remarks=None,
                source_file="shipments_a_1.csv")
    cases = [
        # expected, actual, ordered, shipped, delivered, price -> delayed, status, price_clean, value, lost
        ((d(2024, 1, 5), d(2024, 1, 5), 3, 3, 3, "12.50"), ("N", "Fully Delivered", 12.5, 37.5, 0)),
        ((d(2024, 1, 5), d(2024, 1, 6), 3, 3, 2, "$12.50"), ("Y", "Partial Delivery", None, None, 1)),
        ((d(2024, 1, 5), d(2024, 1, 4), 3, 3, 4, "2.12 "), ("Unknown", "Partial Delivery", 2.12, 8.48, -1)),
        ((d(2024, 1, 5), None, 3, 3, None, "N/A"), ("Unknown", "No Delivery", None, None, None)),
        ((None, d(2024, 1, 4), None, 3, 0, "1,234.00"), ("Unknown", "Partial Delivery", None, None, 3)),
        ((d(2024, 1, 5), d(2024, 1, 5), 2, 2, 2, " "), ("N", "Fully Delivered", None, None, 0)),
    ]
    rows = []
    for i, ((exp, act, o, s, dl, price), _) in enumerate(cases):
        r = dict(base, shipment_id=i, expected_delivery=exp, actual_delivery=act, quantity_ordered=o,
                 quantity_shipped=s, quantity_delivered=dl, unit_price=price)
        rows.append(tuple(r[f.name] for f in schema.fields))
    silver = FEEDS["shipment"].clean(spark.createDataFrame(rows, schema), RUN)
    got = {r.shipment_id: r for r in silver.collect()}
    for i, (_, (delayed, status, price, value, lost)) in enumerate(cases):
        r = got[i]
        assert (r.is_delayed, r.delivery_status, r.unit_price_clean, r.lost_in_transit) == (delayed, status, price, lost)
        assert r.effective_delivered_value == value
    assert got[5].unit_price is None


def test_master_rules(spark, ansi):
    df = spark.createDataFrame(
        [("Net 30", "+31 (0)20-555", 1), ("2/10 Net 30", "n/a", 0), ("COD", None, 2),
         ("99999999999", "020.555.0100 x12", None), ("NET-45", "  ", 1)],
        "terms string, phone string, active int",
    )
    got = df.select(
        fc.payment_days("terms").alias("days"), fc.normalize_phone("phone").alias("phone"),
        fc.active_flag("active").alias("active"),
    ).collect()
    assert [r.days for r in got] == [30, 21030, None, None, 45]
    assert [r.phone for r in got] == ["+31020555", "", None, "020555010012", ""]
    assert [r.active for r in got] == [True, False, False, False, True]


def test_inventory_rules(spark, ansi):
    df = spark.createDataFrame(
        [(10, 4, None, 2.5, 5), (10, 12, 3, 1.0, 5), (10, 4, 0, None, 7), (None, 4, None, 1.0, 5), (1, 1, 8, 1.005, None)],
        "on_hand int, reserved int, reported int, cost double, rop int",
    )
    got = df.select(
        fc.calculated_available("on_hand", "reserved").alias("calc"),
        fc.final_available("reported", "on_hand", "reserved").alias("final"),
        fc.inventory_value("on_hand", "cost").alias("value"),
        fc.stock_status(fc.calculated_available("on_hand", "reserved"), "rop").alias("status"),
        fc.below_reorder(fc.final_available("reported", "on_hand", "reserved"), "rop").alias("below"),
    ).collect()
    assert [(r.calc, r.final) for r in got] == [(6, 6), (-2, 3), (6, 0), (None, None), (0, 8)]
    assert [r.value for r in got] == [25.0, 10.0, None, None, 1.01]
    assert [r.status for r in got] == ["Healthy", "Out Of Stock", "Low Quantity", "Healthy", "Out Of Stock"]
    assert [r.below for r in got] == [False, True, True, False, False]


def test_blank_to_null_touches_only_blank_strings(spark):
    from feedworks.operators.hygiene import blank_to_null

    df = spark.createDataFrame([("", "  ", " x ", " ", 1, "f.csv")], "a string, b string, c string, d string, n int, source_file string")
    r = blank_to_null(df).first()
    assert (r.a, r.b, r.c, r.d, r.n) == (None, None, " x ", " ", 1)


def test_dotted_header_names_are_handled(spark):
    from feedworks.operators.hygiene import basic_clean

    df = spark.createDataFrame([(1, " "), (1, " "), (None, None)], "`a.b` int, `c d` string").withColumn(
        "source_file", F.lit("f.csv")
    )
    assert basic_clean(df).count() == 1
