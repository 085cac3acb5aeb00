"""Feed specifications: how a landing file is routed, checked and cleaned.

A feed is one kind of landing file (carriers, warehouses, suppliers, inventory
snapshots, shipments, orders). Its spec says which file names route to it,
which header columns it needs, the declared schema used when reading its CSV
files, and the cleaner that turns its raw rows into silver rows.

Cleaners are pure ``(DataFrame, run_date) -> DataFrame`` functions: no I/O,
only built-in expressions, one shuffle (the per-file de-duplication).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions import columns as fc
from feedworks.operators.hygiene import basic_clean, quoted, stamp_batch

Cleaner = Callable[[DataFrame], dict[str, Column]]


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl_schema(spec: str) -> T.StructType:
    """StructType from ``"name type, ..."`` with simple types, built without a Spark session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class FeedSpec:
    """Everything the loader needs to know about one feed."""

    name: str
    table: str
    route_key: str
    exact_name: bool
    required: tuple[str, ...]
    schema: T.StructType
    derive: Cleaner | None = field(default=None, compare=False)

    def clean(self, raw: DataFrame, run_date: _dt.date) -> DataFrame:
        """Silver rows of this feed: common hygiene, feed rules, load date and batch id."""
        df = basic_clean(raw)
        if self.derive is not None:
            df = df.withColumns(self.derive(df))
        return stamp_batch(df, run_date)


def _carriers(df: DataFrame) -> dict[str, Column]:
    return {"is_active": fc.active_flag(quoted("is_active"))}


def _warehouses(df: DataFrame) -> dict[str, Column]:
    return {
        "phone": fc.normalize_phone(quoted("phone")),
        "is_active": fc.active_flag(quoted("is_active")),
    }


def _suppliers(df: DataFrame) -> dict[str, Column]:
    return {
        "phone": fc.normalize_phone(quoted("phone")),
        "payment_due": fc.payment_days(quoted("payment_terms")),
    }


def _inventory(df: DataFrame) -> dict[str, Column]:
    on_hand, reserved = quoted("quantity_on_hand"), quoted("quantity_reserved")
    calc = fc.calculated_available(on_hand, reserved)
    final = fc.final_available(quoted("quantity_available"), on_hand, reserved)
    return {
        "calculated_quantity_available": calc,
        "final_quantity_available": final,
        "calculated_inventory_value": fc.inventory_value(on_hand, quoted("unit_cost")),
        "quantity_status": fc.stock_status(calc, quoted("reorder_point")),
        "is_below_reorder": fc.below_reorder(final, quoted("reorder_point")),
    }


def _shipments(df: DataFrame) -> dict[str, Column]:
    price = fc.parse_decimal(quoted("unit_price"))
    delivered = fc.to_double(quoted("quantity_delivered"))
    return {
        "is_delayed": fc.delay_flag(quoted("expected_delivery"), quoted("actual_delivery")),
        "delivery_status": fc.delivery_status(
            quoted("quantity_ordered"), quoted("quantity_delivered")
        ),
        "unit_price_clean": price,
        "quantity_delivered_clean": delivered,
        "effective_delivered_value": fc.delivered_value(delivered, price),
        "lost_in_transit": fc.lost_in_transit(
            quoted("quantity_shipped"), quoted("quantity_delivered")
        ),
    }


CARRIERS = FeedSpec(
    name="carriers",
    table="land_carriers",
    route_key="carriers.csv",
    exact_name=True,
    required=("is_active",),
    schema=ddl_schema(
        "carrier_id bigint, carrier_name string, transport_mode string, "
        "country_code string, is_active int"
    ),
    derive=_carriers,
)
WAREHOUSES = FeedSpec(
    name="warehouse",
    table="land_warehouses",
    route_key="warehouses.csv",
    exact_name=True,
    required=("phone", "is_active"),
    schema=ddl_schema(
        "warehouse_id bigint, warehouse_code string, warehouse_name string, city string, "
        "country_code string, phone string, capacity_units int, is_active int"
    ),
    derive=_warehouses,
)
SUPPLIERS = FeedSpec(
    name="supplier",
    table="land_suppliers",
    route_key="suppliers.csv",
    exact_name=True,
    required=("payment_terms", "phone"),
    schema=ddl_schema(
        "supplier_id bigint, supplier_name string, country_code string, payment_terms string, "
        "phone string, contact_email string, lead_time_days int"
    ),
    derive=_suppliers,
)
SHIPMENTS = FeedSpec(
    name="shipment",
    table="land_shipments",
    route_key="shipments",
    exact_name=False,
    required=(
        "expected_delivery",
        "actual_delivery",
        "quantity_ordered",
        "quantity_shipped",
        "quantity_delivered",
        "unit_price",
    ),
    schema=ddl_schema(
        "shipment_id bigint, order_id bigint, line_no int, product_id bigint, supplier_id bigint, "
        "carrier_id bigint, warehouse_id bigint, ship_date date, expected_delivery date, "
        "actual_delivery date, quantity_ordered int, quantity_shipped int, "
        "quantity_delivered int, unit_price string, tracking_number string, remarks string"
    ),
    derive=_shipments,
)
ORDERS = FeedSpec(
    name="orders",
    table="land_orders",
    route_key="orders",
    exact_name=False,
    required=(),
    schema=ddl_schema(
        "order_id bigint, customer_id bigint, order_date date, total_amount double, "
        "currency string, order_status string, priority string, sales_channel string, "
        "ship_to_country string"
    ),
    derive=None,
)
INVENTORY = FeedSpec(
    name="inventory",
    table="land_inventory",
    route_key="inventory_snapshot",
    exact_name=False,
    required=(
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "unit_cost",
        "reorder_point",
    ),
    schema=ddl_schema(
        "snapshot_date date, warehouse_id bigint, product_id bigint, sku string, "
        "category string, quantity_on_hand int, quantity_reserved int, "
        "quantity_available int, unit_cost double, reorder_point int"
    ),
    derive=_inventory,
)

# Routing order: the first matching key wins.
FEEDS: Mapping[str, FeedSpec] = {
    spec.name: spec for spec in (CARRIERS, WAREHOUSES, SUPPLIERS, SHIPMENTS, ORDERS, INVENTORY)
}


def route_feed(file_name: Column | str, feeds: Mapping[str, FeedSpec] = FEEDS) -> Column:
    """Feed of a file by its name, or NULL when nothing matches.

    Exact master names win; otherwise the first key such that the name is
    ``<key>_*.csv``. Matching is case-sensitive, so ``orders.csv`` and
    ``Orders_1.csv`` are unrouted while ``carriers.csv_1.csv`` is a carriers file.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    chain = None
    for spec in feeds.values():
        if spec.exact_name:
            cond = name == F.lit(spec.route_key)
            chain = F.when(cond, F.lit(spec.name)) if chain is None else chain.when(cond, F.lit(spec.name))
    for spec in feeds.values():
        cond = name.startswith(F.lit(spec.route_key + "_")) & name.endswith(F.lit(".csv"))
        chain = F.when(cond, F.lit(spec.name)) if chain is None else chain.when(cond, F.lit(spec.name))
    return chain.otherwise(F.lit(None).cast("string"))


def header_names(header_line: Column | str) -> Column:
    """Column names of a CSV header line, without quotes; a leading byte-order mark is ignored."""
    line = F.col(header_line) if isinstance(header_line, str) else header_line
    # A comma separates names where an even number of quotes follows.
    names = F.split(F.regexp_replace(line, "^\ufeff", ""), ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(names, lambda n: F.when(n.rlike('^".*"$'), F.replace(F.regexp_replace(n, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(n))


def required_columns(feed: Column | str, feeds: Mapping[str, FeedSpec] = FEEDS) -> Column:
    """Array of the required header names of the feed in ``feed``."""
    f = F.col(feed) if isinstance(feed, str) else feed
    chain = None
    for spec in feeds.values():
        arr = F.array(*[F.lit(c) for c in spec.required]).cast("array<string>")
        chain = F.when(f == spec.name, arr) if chain is None else chain.when(f == spec.name, arr)
    return chain


def missing_columns(header_line: Column | str, feed: Column | str) -> Column:
    """Required names absent from the header, sorted; a NULL header misses all of them."""
    names = F.coalesce(header_names(header_line), F.array().cast("array<string>"))
    return F.array_sort(F.array_except(required_columns(feed), names))


def silver_carriers(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Carrier rows cleaned: hygiene, boolean ``is_active``, load date and batch id."""
    return CARRIERS.clean(df, run_date)


def silver_warehouses(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Warehouse rows cleaned: hygiene, normalised phone, boolean ``is_active``."""
    return WAREHOUSES.clean(df, run_date)


def silver_suppliers(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Supplier rows cleaned: hygiene, normalised phone, ``payment_due`` from the terms."""
    return SUPPLIERS.clean(df, run_date)


def silver_inventory(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Inventory rows cleaned: availability, stock value, stock status and reorder flag."""
    return INVENTORY.clean(df, run_date)


def silver_shipments(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Shipment rows cleaned: delay flag, delivery status, price, delivered value, loss."""
    return SHIPMENTS.clean(df, run_date)


def silver_orders(df: DataFrame, run_date: _dt.date) -> DataFrame:
    """Order rows cleaned: hygiene, load date and batch id."""
    return ORDERS.clean(df, run_date)
