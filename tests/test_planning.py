"""Shrinkage, forecasts and merged current rows on small made-up data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from feedworks.operators.feeds import FEEDS
from feedworks.plans import current, planning
from feedworks.plans.loads import silver_rows
from feedworks.operators.current_state import with_file_time
from feedworks.sources.current_table import CurrentTable
from feedworks.sources.landing import Landing, landing_tables


def _day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n)


def _rows(spark, feed: str, file: str, rows: list[dict]):
    schema = FEEDS[feed].schema
    made = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(made, schema).withColumn("source_file", F.lit(file))


def test_shrinkage_between_snapshots(spark):
    names = {"inventory_snapshot_1.csv": "inventory", "inventory_snapshot_2.csv": "inventory", "shipments_a_1.csv": "shipment"}
    files = spark.createDataFrame(
        [(n, n, 1, dt.datetime(2024, 4, i + 1), ",".join(FEEDS[f].schema.fieldNames())) for i, (n, f) in enumerate(names.items())],
        "file_name string, path string, size_bytes long, modified_at timestamp_ntz, header_line string",
    )
    stock = lambda day, product, on_hand: {"snapshot_date": day, "warehouse_id": 1, "product_id": product, "quantity_on_hand": on_hand}
    first = [stock(_day(0), 1, 100), stock(_day(7), 1, 50), stock(_day(0), 2, 9), stock(_day(7), 2, None), stock(_day(14), 2, 1), stock(None, 1, 5)]
    second = [stock(_day(7), 1, 60), stock(_day(14), 1, 60), stock(_day(21), 1, 10)]
    sent = lambda i, day, n: {"shipment_id": i, "warehouse_id": 1, "product_id": 1, "ship_date": day, "quantity_shipped": n}
    shipped = [sent(1, _day(0), 99), sent(2, _day(1), 10), sent(3, _day(7), 5), sent(4, _day(8), 7), sent(5, _day(9), None), sent(6, None, 50)]
    landing = Landing(
        files=files,
        feeds={
            "inventory": _rows(spark, "inventory", "inventory_snapshot_1.csv", first).unionByName(
                _rows(spark, "inventory", "inventory_snapshot_2.csv", second)
            ),
            "shipment": _rows(spark, "shipment", "shipments_a_1.csv", shipped),
        },
    )
    # The first snapshot's own shipments are in its count already, and the later file's count of day 7 holds.
    assert {tuple(r) for r in planning.shrinkage(landing).collect()} == {
        (1, 1, _day(7), _day(0), 100, 60, 15, 25), (1, 1, _day(21), _day(14), 60, 10, 0, 50),
    }


def test_forecast_follows_weekday_and_size(spark):
    rng, lines = random.Random(1), []
    for warehouse, size in ((1, 40), (2, 4), (3, 0.1)):
        for n in range(180):
            day = _day(n)
            lines += [(warehouse, day)] * int(size * (2 if day.weekday() == 4 else 0.5) + rng.random())
    table = spark.createDataFrame([*lines, (None, _day(3)), (1, None)], "warehouse_id long, ship_date date")
    found = planning.workload_forecast(table, _day(0), _day(151), 28).collect()
    assert len(found) == 3 * 28 and min(r["ship_date"] for r in found) == _day(152)
    error = base = 0.0
    for r in found:
        actual = lines.count((r["warehouse_id"], r["ship_date"]))
        mean = sum(w == r["warehouse_id"] and d <= _day(151) for w, d in lines) / 152
        error, base = error + abs(actual - r["predicted_lines"]), base + abs(actual - mean)
    assert error < 0.5 * base


@pytest.mark.parametrize("feed, key", [("orders", "order_id"), ("carriers", "carrier_id")])
def test_merging_files_again_changes_nothing(spark, small_dir, tmp_path, feed, key):
    landing = landing_tables(spark, small_dir)
    rows = with_file_time(silver_rows(landing, feed), landing.files).cache()
    columns = current.ORDER_COLUMNS if feed == "orders" else current.CARRIER_COLUMNS
    order = [F.col("file_modified_at"), F.col("source_file"), F.col(columns[5] if feed == "orders" else columns[1])]
    table = CurrentTable(spark, str(tmp_path / "current"), [key], order, columns, buckets=4)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    half = rows.where(F.col("source_file").isin(files[1::2]))
    whole = current.order_state(landing) if feed == "orders" else current.carrier_state(landing)
    expected = sorted(map(str, whole.collect()))
    for batch in (half, rows.where(F.col("source_file").isin(files[::2])), half):
        table.apply(batch)
    assert sorted(map(str, table.read().select(whole.columns).collect())) == expected


def test_sets_bought_together_match_counting(spark):
    rng = random.Random(3)
    orders = {i: {p for p in range(6) if rng.random() < 0.5} | {9} for i in range(40)}
    lines = [(i, p) for i, items in orders.items() for p in [*items, 9]]
    table = spark.createDataFrame([*lines, (None, 1), (77, None)], "order_id long, product_id long")
    share = lambda items: sum(items <= held for held in orders.values()) / 40
    expected = {}
    for size in range(2, 8):
        for items in itertools.combinations([*range(6), 9], size):
            if share(set(items)) >= 0.275:  # 11 of 40 orders exactly
                expected[items] = share(set(items)) * 40, share(set(items)) / math.prod(share({i}) for i in items)
    found = {tuple(r["products"]): (r["orders"], r["lift"]) for r in planning.sets_bought_together(table, 0.275).collect()}
    assert found.keys() == expected.keys() and 11 in {n for n, _ in found.values()}
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
    assert planning.sets_bought_together(table.limit(0), 0.1).count() == 0


def test_no_changes_after_the_last_file(spark, small_dir):
    assert current.changed_shipments(landing_tables(spark, small_dir), dt.date(2100, 1, 1)).count() == 0
