"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each query reads the bronze landing tables registered as views under their
table names (``land_files``, ``land_shipments``, ``ingest_ledger``, ...). The
shared common table expressions below restate the cleaning rules row by row:
routing, header check, empty-row drop, per-file de-duplication, blank-to-NULL
and each feed's derived columns. Tests run these against the same tables and
compare with the Spark plans.
"""

from __future__ import annotations

from feedworks.plans.loads import DEFAULT_RUN_DATE

RUN_DATE_SQL = f"DATE '{DEFAULT_RUN_DATE.isoformat()}'"
RUN_DAY_SQL = f"'{DEFAULT_RUN_DATE:%Y%m%d}'"

# Input columns of each feed, and which of them are strings.
FEED_COLUMNS = {
    "carriers": ["carrier_id", "carrier_name", "transport_mode", "country_code", "is_active"],
    "warehouse": [
        "warehouse_id", "warehouse_code", "warehouse_name", "city", "country_code", "phone",
        "capacity_units", "is_active",
    ],
    "supplier": [
        "supplier_id", "supplier_name", "country_code", "payment_terms", "phone", "contact_email",
        "lead_time_days",
    ],
    "inventory": [
        "snapshot_date", "warehouse_id", "product_id", "sku", "category", "quantity_on_hand",
        "quantity_reserved", "quantity_available", "unit_cost", "reorder_point",
    ],
    "shipment": [
        "shipment_id", "order_id", "line_no", "product_id", "supplier_id", "carrier_id",
        "warehouse_id", "ship_date", "expected_delivery", "actual_delivery", "quantity_ordered",
        "quantity_shipped", "quantity_delivered", "unit_price", "tracking_number", "remarks",
    ],
    "orders": [
        "order_id", "customer_id", "order_date", "total_amount", "currency", "order_status",
        "priority", "sales_channel", "ship_to_country",
    ],
}
FEED_STRINGS = {
    "carriers": {"carrier_name", "transport_mode", "country_code"},
    "warehouse": {"warehouse_code", "warehouse_name", "city", "country_code", "phone"},
    "supplier": {"supplier_name", "country_code", "payment_terms", "phone", "contact_email"},
    "inventory": {"sku", "category"},
    "shipment": {"unit_price", "tracking_number", "remarks"},
    "orders": {"currency", "order_status", "priority", "sales_channel", "ship_to_country"},
}
FEED_TABLES = {
    "carriers": "land_carriers", "warehouse": "land_warehouses", "supplier": "land_suppliers",
    "inventory": "land_inventory", "shipment": "land_shipments", "orders": "land_orders",
}
FEED_REQUIRED = {
    "carriers": ["is_active"],
    "warehouse": ["phone", "is_active"],
    "supplier": ["payment_terms", "phone"],
    "inventory": ["quantity_on_hand", "quantity_reserved", "quantity_available", "unit_cost", "reorder_point"],
    "shipment": [
        "expected_delivery", "actual_delivery", "quantity_ordered", "quantity_shipped",
        "quantity_delivered", "unit_price",
    ],
    "orders": [],
}

ROUTE_SQL = """CASE
    WHEN file_name = 'carriers.csv' THEN 'carriers'
    WHEN file_name = 'warehouses.csv' THEN 'warehouse'
    WHEN file_name = 'suppliers.csv' THEN 'supplier'
    WHEN starts_with(file_name, 'carriers.csv_') AND ends_with(file_name, '.csv') THEN 'carriers'
    WHEN starts_with(file_name, 'warehouses.csv_') AND ends_with(file_name, '.csv') THEN 'warehouse'
    WHEN starts_with(file_name, 'suppliers.csv_') AND ends_with(file_name, '.csv') THEN 'supplier'
    WHEN starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv') THEN 'shipment'
    WHEN starts_with(file_name, 'orders_') AND ends_with(file_name, '.csv') THEN 'orders'
    WHEN starts_with(file_name, 'inventory_snapshot_') AND ends_with(file_name, '.csv') THEN 'inventory'
  END"""

HEADER_SQL = (
    "string_split(CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2) "
    "ELSE header_line END, ',')"
)

BATCH_SQL = (
    "CASE WHEN regexp_full_match(string_split(replace(source_file, '.csv', ''), '_')[-1], '[0-9]+') "
    f"THEN string_split(replace(source_file, '.csv', ''), '_')[-1] ELSE {RUN_DAY_SQL} END"
)


def _required_sql(feed: str) -> str:
    return "[" + ", ".join(f"'{c}'" for c in FEED_REQUIRED[feed]) + "]::VARCHAR[]"


def _kept_sql(feed: str) -> str:
    cols = FEED_COLUMNS[feed]
    empty = " AND ".join(f"{c} IS NULL" for c in cols)
    nulled = ", ".join(
        f"CASE WHEN trim({c}, ' ') = '' THEN NULL ELSE {c} END AS {c}" if c in FEED_STRINGS[feed] else c
        for c in cols
    )
    return (
        f"kept_{feed} AS (SELECT DISTINCT {', '.join(cols)}, source_file FROM {FEED_TABLES[feed]} "
        f"WHERE source_file IN (SELECT file_name FROM loadable WHERE feed = '{feed}') AND NOT ({empty})),\n"
        f"nulled_{feed} AS (SELECT {nulled}, source_file FROM kept_{feed})"
    )


_DERIVED = {
    "carriers": "* REPLACE (coalesce(TRY_CAST(is_active AS DOUBLE) = 1, false) AS is_active)",
    "warehouse": (
        "* REPLACE (regexp_replace(phone, '[^0-9+]', '', 'g') AS phone, "
        "coalesce(TRY_CAST(is_active AS DOUBLE) = 1, false) AS is_active)"
    ),
    "supplier": (
        "* REPLACE (regexp_replace(phone, '[^0-9+]', '', 'g') AS phone), "
        "CASE WHEN regexp_replace(payment_terms, '[^0-9]', '', 'g') = '' THEN NULL "
        "ELSE TRY_CAST(regexp_replace(payment_terms, '[^0-9]', '', 'g') AS INTEGER) END AS payment_due"
    ),
    "inventory": (
        "*, quantity_on_hand - quantity_reserved AS calculated_quantity_available, "
        "coalesce(quantity_available, quantity_on_hand - quantity_reserved) AS final_quantity_available, "
        "round(quantity_on_hand * unit_cost, 2) AS calculated_inventory_value, "
        "CASE WHEN quantity_on_hand - quantity_reserved <= 0 THEN 'Out Of Stock' "
        "WHEN quantity_on_hand - quantity_reserved <= reorder_point THEN 'Low Quantity' "
        "ELSE 'Healthy' END AS quantity_status, "
        "coalesce(coalesce(quantity_available, quantity_on_hand - quantity_reserved) <= reorder_point, false) "
        "AS is_below_reorder"
    ),
    "shipment": (
        "*, CASE WHEN actual_delivery = expected_delivery THEN 'N' "
        "WHEN actual_delivery > expected_delivery THEN 'Y' ELSE 'Unknown' END AS is_delayed, "
        "CASE WHEN quantity_delivered IS NULL THEN 'No Delivery' "
        "WHEN quantity_delivered = quantity_ordered THEN 'Fully Delivered' "
        "ELSE 'Partial Delivery' END AS delivery_status, "
        "CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
        "THEN CAST(trim(unit_price, ' ') AS DOUBLE) END AS unit_price_clean, "
        "CAST(quantity_delivered AS DOUBLE) AS quantity_delivered_clean, "
        "round(CAST(quantity_delivered AS DOUBLE) * CASE WHEN regexp_full_match(unit_price, "
        "' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') THEN CAST(trim(unit_price, ' ') AS DOUBLE) END, 2) "
        "AS effective_delivered_value, "
        "quantity_shipped - quantity_delivered AS lost_in_transit"
    ),
    "orders": "*",
}


def _silver_sql(feed: str) -> str:
    return (
        f"silver_{feed} AS (SELECT *, {RUN_DATE_SQL} AS load_date, {BATCH_SQL} AS batch_id "
        f"FROM (SELECT {_DERIVED[feed]} FROM nulled_{feed}))"
    )


_LOADABLE = (
    "files AS (SELECT *, " + ROUTE_SQL + " AS feed, " + HEADER_SQL + " AS names FROM land_files),\n"
    "loadable AS (SELECT file_name, feed FROM files WHERE feed IS NOT NULL AND CASE feed "
    + " ".join(
        f"WHEN '{f}' THEN len(list_filter({_required_sql(f)}, lambda x: NOT list_contains(coalesce(names, []::VARCHAR[]), x))) = 0"
        for f in FEED_REQUIRED
    )
    + " END)"
)

# After the stated ordering, remaining ties are broken by the row's own values in
# column order (greatest first, NULL lowest), the same rule as the Spark plans.
SHIPMENT_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "shipment_id", "order_id", "line_no", "product_id", "supplier_id", "carrier_id", "warehouse_id",
    "ship_date", "expected_delivery", "actual_delivery", "quantity_ordered", "quantity_shipped",
    "quantity_delivered", "is_delayed", "delivery_status", "effective_delivered_value", "lost_in_transit",
    "source_file"])
ORDER_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "order_id", "customer_id", "order_date", "total_amount", "currency", "order_status", "priority",
    "sales_channel", "ship_to_country", "source_file"])
CARRIER_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "carrier_id", "carrier_name", "transport_mode", "country_code", "is_active", "source_file"])
POSITION_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "warehouse_id", "product_id", "snapshot_date", "quantity_on_hand", "quantity_reserved",
    "final_quantity_available", "reorder_point", "calculated_inventory_value", "quantity_status",
    "is_below_reorder", "source_file", "category"])

_STATES = f"""
ship_t AS (SELECT s.*, f.modified_at AS fm FROM silver_shipment s LEFT JOIN land_files f
           ON s.source_file = f.file_name WHERE s.shipment_id IS NOT NULL),
shipment_state AS (
  SELECT * EXCLUDE (fm, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY fm DESC NULLS LAST,
             source_file DESC, actual_delivery DESC NULLS LAST, quantity_delivered DESC NULLS LAST,
             {SHIPMENT_TIE}) AS rn,
           count(*) OVER (PARTITION BY shipment_id) AS reports
    FROM ship_t) WHERE rn = 1),
order_t AS (SELECT o.*, f.modified_at AS fm FROM silver_orders o LEFT JOIN land_files f
            ON o.source_file = f.file_name WHERE o.order_id IS NOT NULL),
order_state AS (
  SELECT * EXCLUDE (fm, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fm DESC NULLS LAST,
             source_file DESC, order_status DESC NULLS LAST, {ORDER_TIE}) AS rn,
           count(*) OVER (PARTITION BY order_id) AS reports
    FROM order_t) WHERE rn = 1),
inv_t AS (SELECT i.*, f.modified_at AS fm FROM silver_inventory i LEFT JOIN land_files f
          ON i.source_file = f.file_name WHERE i.warehouse_id IS NOT NULL AND i.product_id IS NOT NULL),
inventory_position AS (
  SELECT * EXCLUDE (fm, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date DESC NULLS LAST,
             fm DESC NULLS LAST, source_file DESC, {POSITION_TIE}) AS rn
    FROM inv_t) WHERE rn = 1)"""

COMMON_SQL = (
    "WITH "
    + _LOADABLE
    + ",\n"
    + ",\n".join(_kept_sql(f) + ",\n" + _silver_sql(f) for f in FEED_COLUMNS)
    + ","
    + _STATES
    + "\n"
)


def _silver_select(feed: str, extra: str = "") -> str:
    return f"SELECT * FROM silver_{feed}{extra}"


LOAD_CARRIERS_SQL = _silver_select("carriers")
LOAD_WAREHOUSES_SQL = _silver_select("warehouse")
LOAD_SUPPLIERS_SQL = _silver_select("supplier")
LOAD_INVENTORY_SQL = _silver_select("inventory")
LOAD_SHIPMENTS_SQL = _silver_select("shipment")
LOAD_ORDERS_SQL = _silver_select("orders")

LIST_LANDING_FILES_SQL = (
    "SELECT file_name, path, size_bytes, modified_at FROM land_files WHERE ends_with(file_name, '.csv')"
)
ROUTE_FILES_SQL = (
    "SELECT file_name, feed, " + BATCH_SQL.replace("source_file", "file_name") + " AS batch_id FROM files"
)
FILES_WITH_STATUS_SQL = (
    "SELECT DISTINCT file_name FROM ingest_ledger WHERE status = 'SUCCESS' AND layer = 'raw'"
)
PENDING_FILES_SQL = """
SELECT file_name, path FROM land_files f WHERE ends_with(file_name, '.csv') AND (
  NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.file_name = f.file_name AND l.layer = 'raw' AND l.status = 'SUCCESS')
  OR EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.file_name = f.file_name AND l.layer = 'raw' AND l.status = 'FAILED'))
"""
VALIDATE_FEED_HEADERS_SQL = (
    "SELECT file_name, feed, list_sort(CASE feed "
    + " ".join(
        f"WHEN '{f}' THEN list_filter({_required_sql(f)}, lambda x: NOT list_contains(coalesce(names, []::VARCHAR[]), x))"
        for f in FEED_REQUIRED
    )
    + " END) AS missing_columns, file_name IN (SELECT file_name FROM loadable) AS valid "
    "FROM files WHERE feed IS NOT NULL AND ends_with(file_name, '.csv')"
)
STALE_FEEDS_SQL = f"""
SELECT feed, count(*) AS files, arg_max(file_name, (modified_at, file_name)) AS latest_file,
       max(modified_at) AS latest_modified_at,
       date_diff('day', CAST(max(modified_at) AS DATE), {RUN_DATE_SQL}) AS days_since
FROM files WHERE feed IS NOT NULL AND ends_with(file_name, '.csv') GROUP BY feed
"""
LEDGER_STATUS_REPORT_SQL = """
SELECT layer, status, processed_date, count(*) AS files, CAST(sum(raw_count) AS BIGINT) AS raw_rows
FROM ingest_ledger GROUP BY ALL
"""
LEDGER_LISTING_RECONCILE_SQL = """
SELECT coalesce(f.file_name, l.file_name) AS file_name, f.file_name IS NOT NULL AS listed, l.status,
  CASE WHEN f.file_name IS NULL THEN 'not_listed' WHEN l.status IS NULL THEN 'unrecorded'
       WHEN l.status = 'SUCCESS' THEN 'loaded' WHEN l.status = 'FAILED' THEN 'retry'
       WHEN l.status = 'SKIPPED' THEN 'skipped' END AS state
FROM (SELECT file_name FROM land_files WHERE ends_with(file_name, '.csv')) f
FULL JOIN (SELECT file_name, status FROM ingest_ledger WHERE layer = 'raw') l ON f.file_name = l.file_name
"""
LANDING_BACKLOG_SQL = f"""
SELECT p.file_name, fl.feed, fl.size_bytes,
       date_diff('day', CAST(fl.modified_at AS DATE), {RUN_DATE_SQL}) AS age_days, l.status AS last_status
FROM ({PENDING_FILES_SQL}) p JOIN files fl ON p.file_name = fl.file_name
LEFT JOIN (SELECT file_name, status FROM ingest_ledger WHERE layer = 'raw') l ON l.file_name = p.file_name
WHERE fl.feed IS NOT NULL
"""

SHIPMENT_LATEST_STATE_SQL = """
SELECT shipment_id, order_id, line_no, product_id, supplier_id, carrier_id, warehouse_id, ship_date,
  expected_delivery, actual_delivery, quantity_ordered, quantity_shipped, quantity_delivered, is_delayed,
  delivery_status, effective_delivered_value, lost_in_transit, source_file, reports
FROM shipment_state
"""
ORDER_LATEST_STATUS_SQL = "SELECT * EXCLUDE (load_date, batch_id) FROM order_state"
CARRIER_MASTER_CURRENT_SQL = f"""
SELECT * EXCLUDE (fm, rn, load_date, batch_id) FROM (
  SELECT c.*, f.modified_at AS fm,
    row_number() OVER (PARTITION BY carrier_id ORDER BY f.modified_at DESC NULLS LAST, source_file DESC,
                       carrier_name DESC NULLS LAST, {CARRIER_TIE}) AS rn,
    count(DISTINCT source_file) OVER (PARTITION BY carrier_id) AS versions
  FROM silver_carriers c LEFT JOIN land_files f ON c.source_file = f.file_name
  WHERE carrier_id IS NOT NULL) WHERE rn = 1
"""
LATEST_INVENTORY_POSITION_SQL = """
SELECT warehouse_id, product_id, snapshot_date, quantity_on_hand, quantity_reserved, final_quantity_available,
       reorder_point, calculated_inventory_value, quantity_status, is_below_reorder, source_file
FROM inventory_position
"""

SHIPMENT_DELIVERY_SUMMARY_SQL = """
SELECT is_delayed, delivery_status, count(*) AS lines, CAST(sum(lost_in_transit) AS BIGINT) AS lost_units,
       sum(effective_delivered_value) AS delivered_value
FROM silver_shipment GROUP BY ALL
"""
CARRIER_ON_TIME_SQL = """
SELECT carrier_id, count(*) AS lines,
  count(*) FILTER (WHERE actual_delivery IS NOT NULL AND expected_delivery IS NOT NULL) AS delivered,
  count(*) FILTER (WHERE actual_delivery = expected_delivery) AS on_time,
  count(*) FILTER (WHERE actual_delivery > expected_delivery) AS late,
  count(*) FILTER (WHERE actual_delivery < expected_delivery) AS early,
  CASE WHEN count(*) FILTER (WHERE actual_delivery IS NOT NULL AND expected_delivery IS NOT NULL) > 0
       THEN count(*) FILTER (WHERE actual_delivery = expected_delivery) /
            count(*) FILTER (WHERE actual_delivery IS NOT NULL AND expected_delivery IS NOT NULL) END AS on_time_rate
FROM shipment_state GROUP BY carrier_id
"""
CARRIER_TRANSIT_LOSS_SQL = """
SELECT carrier_id, strftime(ship_date, '%Y-%m') AS ship_month, count(*) AS lines,
  count(*) FILTER (WHERE lost_in_transit > 0) AS loss_lines,
  CAST(coalesce(sum(lost_in_transit) FILTER (WHERE lost_in_transit > 0), 0) AS BIGINT) AS lost_units,
  CAST(coalesce(-sum(lost_in_transit) FILTER (WHERE lost_in_transit < 0), 0) AS BIGINT) AS over_units
FROM shipment_state WHERE ship_date IS NOT NULL GROUP BY ALL
"""
SUPPLIER_FILL_RATE_SQL = """
SELECT supplier_id, count(*) AS lines,
  CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS ordered_units,
  CAST(coalesce(sum(quantity_delivered), 0) AS BIGINT) AS delivered_units,
  count(*) FILTER (WHERE delivery_status = 'Fully Delivered') AS full_lines,
  CASE WHEN coalesce(sum(quantity_ordered), 0) <> 0
       THEN coalesce(sum(quantity_delivered), 0) / sum(quantity_ordered) END AS fill_rate
FROM shipment_state WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""
SUPPLIER_SCORECARD_SQL = f"""
SELECT m.supplier_id, m.supplier_name, m.payment_due, coalesce(fr.lines, 0) AS lines, fr.fill_rate,
  lt.late_share
FROM (SELECT supplier_id, min(supplier_name) AS supplier_name, min(payment_due) AS payment_due
      FROM silver_supplier WHERE supplier_id IS NOT NULL GROUP BY supplier_id) m
LEFT JOIN ({SUPPLIER_FILL_RATE_SQL}) fr ON fr.supplier_id = m.supplier_id
LEFT JOIN (SELECT supplier_id, avg(CASE WHEN actual_delivery > expected_delivery THEN 1.0 ELSE 0.0 END) AS late_share
           FROM shipment_state WHERE actual_delivery IS NOT NULL AND expected_delivery IS NOT NULL
           GROUP BY supplier_id) lt ON lt.supplier_id = m.supplier_id
"""
DELAY_DAYS_DISTRIBUTION_SQL = """
SELECT delay_days, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT date_diff('day', expected_delivery, actual_delivery) AS delay_days FROM shipment_state
  WHERE expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL) GROUP BY delay_days
"""
LATE_RATE_BY_WEEKDAY_SQL = """
SELECT isodow(ship_date) AS weekday, count(*) AS lines,
  count(*) FILTER (WHERE actual_delivery > expected_delivery) AS late_lines,
  count(*) FILTER (WHERE actual_delivery > expected_delivery) / count(*) AS late_rate
FROM shipment_state WHERE ship_date IS NOT NULL AND expected_delivery IS NOT NULL AND actual_delivery IS NOT NULL
GROUP BY ALL
"""
MONTHLY_DELIVERED_VALUE_SQL = """
SELECT warehouse_id, strftime(actual_delivery, '%Y-%m') AS month, count(*) AS lines,
  CAST(coalesce(sum(quantity_delivered), 0) AS BIGINT) AS delivered_units,
  sum(effective_delivered_value) AS delivered_value
FROM shipment_state WHERE actual_delivery IS NOT NULL GROUP BY ALL
"""
TOP_PRODUCTS_BY_VALUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY delivered_value DESC, product_id) AS INTEGER) AS rank, product_id,
       delivered_value, lines
FROM (SELECT product_id, sum(effective_delivered_value) AS delivered_value, count(*) AS lines
      FROM shipment_state WHERE product_id IS NOT NULL GROUP BY product_id
      HAVING sum(effective_delivered_value) IS NOT NULL)
ORDER BY delivered_value DESC, product_id LIMIT 20
"""
ORDER_DELIVERY_ROLLUP_SQL = """
SELECT o.order_id, o.order_date, coalesce(s.lines, 0) AS lines, coalesce(s.ordered_units, 0) AS ordered_units,
  coalesce(s.delivered_units, 0) AS delivered_units, coalesce(s.undelivered_lines, 0) AS undelivered_lines,
  s.last_delivery,
  CASE WHEN coalesce(s.undelivered_lines, 0) = 0 THEN date_diff('day', o.order_date, s.last_delivery) END
    AS days_to_deliver
FROM order_state o LEFT JOIN (
  SELECT order_id, count(*) AS lines, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS ordered_units,
    CAST(coalesce(sum(quantity_delivered), 0) AS BIGINT) AS delivered_units,
    count(*) FILTER (WHERE actual_delivery IS NULL) AS undelivered_lines, max(actual_delivery) AS last_delivery
  FROM shipment_state GROUP BY order_id) s ON s.order_id = o.order_id
"""
SUPPLIER_LEAD_TIME_ADHERENCE_SQL = """
SELECT s.supplier_id, any_value(lt.lead_time) AS lead_time, count(*) AS lines,
  count(*) FILTER (WHERE date_diff('day', o.order_date, s.actual_delivery) <= lt.lead_time) AS within_lead,
  count(*) FILTER (WHERE date_diff('day', o.order_date, s.actual_delivery) <= lt.lead_time) / count(*) AS adherence,
  avg(date_diff('day', o.order_date, s.actual_delivery)) AS avg_elapsed
FROM shipment_state s
JOIN order_state o ON o.order_id = s.order_id AND o.order_date IS NOT NULL
JOIN (SELECT supplier_id, max(lead_time_days) AS lead_time FROM silver_supplier
      WHERE supplier_id IS NOT NULL AND lead_time_days IS NOT NULL GROUP BY supplier_id) lt
  ON lt.supplier_id = s.supplier_id
WHERE s.actual_delivery IS NOT NULL GROUP BY s.supplier_id
"""
IN_TRANSIT_AGING_SQL = f"""
SELECT carrier_id, CASE WHEN od <= 0 THEN 'not_due' WHEN od <= 7 THEN '1-7' WHEN od <= 30 THEN '8-30'
  ELSE '31+' END AS bucket, count(*) AS lines, CAST(coalesce(sum(quantity_shipped), 0) AS BIGINT) AS units
FROM (SELECT *, date_diff('day', expected_delivery, {RUN_DATE_SQL}) AS od FROM shipment_state
      WHERE actual_delivery IS NULL AND expected_delivery IS NOT NULL) GROUP BY ALL
"""
LATE_ARRIVING_ROWS_SQL = """
SELECT s.source_file, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', s.ship_date, CAST(f.modified_at AS DATE)) > 31) AS late_rows,
  max(date_diff('day', s.ship_date, CAST(f.modified_at AS DATE))) AS max_lag_days
FROM silver_shipment s JOIN land_files f ON s.source_file = f.file_name GROUP BY s.source_file
"""
UNIT_PRICE_FAILURES_SQL = """
SELECT source_file, count(*) AS bad_rows, count(DISTINCT unit_price) AS distinct_bad_values,
  min(unit_price) AS example_value
FROM silver_shipment WHERE unit_price IS NOT NULL AND unit_price_clean IS NULL GROUP BY source_file
"""
REFERENTIAL_INTEGRITY_SQL = """
SELECT relation, count(*) FILTER (WHERE id IS NOT NULL AND NOT known) AS orphan_rows,
  count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND NOT known) AS orphan_ids,
  count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM (
  SELECT 'carrier' AS relation, carrier_id AS id,
         carrier_id IN (SELECT carrier_id FROM silver_carriers WHERE carrier_id IS NOT NULL) AS known FROM silver_shipment
  UNION ALL SELECT 'warehouse', warehouse_id,
         warehouse_id IN (SELECT warehouse_id FROM silver_warehouse WHERE warehouse_id IS NOT NULL) FROM silver_shipment
  UNION ALL SELECT 'supplier', supplier_id,
         supplier_id IN (SELECT supplier_id FROM silver_supplier WHERE supplier_id IS NOT NULL) FROM silver_shipment
  UNION ALL SELECT 'order', order_id,
         order_id IN (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL) FROM silver_shipment
  UNION ALL SELECT 'product', product_id,
         product_id IN (SELECT product_id FROM silver_inventory WHERE product_id IS NOT NULL) FROM silver_shipment
) GROUP BY relation
"""
DAILY_ORDER_INTAKE_SQL = """
SELECT order_date, upper(trim(currency, ' ')) AS currency_code, count(*) AS orders, sum(total_amount) AS amount,
  count(*) FILTER (WHERE upper(trim(order_status, ' ')) = 'CANCELLED') AS cancelled
FROM order_state WHERE order_date IS NOT NULL GROUP BY ALL
"""
ORDER_MIX_SQL = """
SELECT order_status, priority, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM order_state GROUP BY ALL
"""
CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(*) AS orders, sum(total_amount) AS amount, min(order_date) AS first_order,
  max(order_date) AS last_order,
  count(*) FILTER (WHERE upper(trim(order_status, ' ')) = 'CANCELLED') AS cancelled
FROM order_state WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
REORDER_CANDIDATES_SQL = """
SELECT warehouse_id, product_id, snapshot_date, final_quantity_available, reorder_point,
  reorder_point - final_quantity_available AS shortfall
FROM inventory_position WHERE is_below_reorder
"""
STOCK_STATUS_COUNTS_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE quantity_status = 'Out Of Stock') AS out_of_stock,
  count(*) FILTER (WHERE quantity_status = 'Low Quantity') AS low_quantity,
  count(*) FILTER (WHERE quantity_status = 'Healthy') AS healthy,
  count(*) FILTER (WHERE is_below_reorder) AS below_reorder
FROM silver_inventory GROUP BY source_file
"""
INVENTORY_VALUE_BY_WAREHOUSE_SQL = """
SELECT warehouse_id, snapshot_date, count(*) AS rows, count(calculated_inventory_value) AS valued_rows,
  sum(calculated_inventory_value) AS stock_value, CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT) AS units_on_hand
FROM silver_inventory GROUP BY ALL
"""
AVAILABILITY_MISMATCH_SQL = """
SELECT source_file, count(*) AS rows, count(quantity_available) AS reported_rows,
  count(*) FILTER (WHERE quantity_available <> calculated_quantity_available) AS mismatched_rows,
  CAST(coalesce(sum(abs(quantity_available - calculated_quantity_available))
       FILTER (WHERE quantity_available <> calculated_quantity_available), 0) AS BIGINT) AS abs_gap,
  count(*) FILTER (WHERE calculated_quantity_available < 0) AS negative_calc
FROM silver_inventory GROUP BY source_file
"""
STOCK_CHANGE_BETWEEN_SNAPSHOTS_SQL = """
SELECT warehouse_id, product_id, snapshot_date, quantity_on_hand,
  lag(snapshot_date) OVER w AS previous_date, lag(quantity_on_hand) OVER w AS previous_on_hand,
  quantity_on_hand - lag(quantity_on_hand) OVER w AS change
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT i.*, row_number() OVER (PARTITION BY warehouse_id, product_id, snapshot_date
                                       ORDER BY f.modified_at DESC NULLS LAST, source_file DESC,
                                                quantity_on_hand DESC NULLS LAST) AS rn
        FROM silver_inventory i LEFT JOIN land_files f ON i.source_file = f.file_name
        WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL)
      WHERE rn = 1)
WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY snapshot_date)
"""
WAREHOUSE_CAPACITY_USE_SQL = """
SELECT coalesce(p.warehouse_id, c.warehouse_id) AS warehouse_id, coalesce(p.positions, 0) AS positions,
  coalesce(p.units_on_hand, 0) AS units_on_hand, c.capacity,
  CASE WHEN c.capacity <> 0 THEN coalesce(p.units_on_hand, 0) / c.capacity END AS utilisation
FROM (SELECT warehouse_id, count(*) AS positions, CAST(coalesce(sum(quantity_on_hand), 0) AS BIGINT) AS units_on_hand
      FROM inventory_position GROUP BY warehouse_id) p
FULL JOIN (SELECT warehouse_id, max(capacity_units) AS capacity FROM silver_warehouse
           WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id) c ON p.warehouse_id = c.warehouse_id
"""
SILVER_VOLUME_BY_BATCH_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, batch_id, count(DISTINCT source_file) AS files, count(*) AS rows "
    f"FROM silver_{f} GROUP BY batch_id"
    for f in FEED_COLUMNS
)
PHONE_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS source, count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS null_phone, "
    "count(*) FILTER (WHERE phone = '') AS empty_phone, "
    "count(*) FILTER (WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 1 AND 6) AS short_phone, "
    "count(*) FILTER (WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7) AS usable_phone "
    f"FROM silver_{f}"
    for f in ("warehouse", "supplier")
)
PAYMENT_TERMS_PARSE_SQL = """
SELECT payment_terms, max(payment_due) AS payment_due, count(*) AS suppliers FROM silver_supplier GROUP BY ALL
"""
INVENTORY_VALUE_BY_CATEGORY_SQL = """
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category_key, count(*) AS positions,
  sum(calculated_inventory_value) AS stock_value,
  count(*) FILTER (WHERE quantity_status = 'Out Of Stock') AS out_of_stock
FROM inventory_position GROUP BY ALL
"""
ROW_COUNT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT l.file_name, '{f}' AS feed, (SELECT count(*) FROM {FEED_TABLES[f]} r WHERE r.source_file = l.file_name) AS raw_count, "
    f"(SELECT count(*) FROM kept_{f} k WHERE k.source_file = l.file_name) AS clean_count "
    f"FROM loadable l WHERE l.feed = '{f}'"
    for f in FEED_COLUMNS
)


def _null_eq(cols: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols)


CROSS_FILE_REPEATS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed,
  (SELECT count(*) FROM (SELECT {', '.join(FEED_COLUMNS[f])} FROM silver_{f} GROUP BY ALL
                          HAVING count(DISTINCT source_file) >= 2)) AS repeated_groups,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_{f} GROUP BY {', '.join(FEED_COLUMNS[f])}
                          HAVING count(DISTINCT source_file) >= 2)) AS repeated_rows,
  (SELECT count(DISTINCT s.source_file) FROM silver_{f} s JOIN (
      SELECT {', '.join(FEED_COLUMNS[f])} FROM silver_{f} GROUP BY ALL HAVING count(DISTINCT source_file) >= 2) g
    ON {_null_eq(FEED_COLUMNS[f], 's', 'g')}) AS files_involved"""
    for f in FEED_COLUMNS
)
CLEANING_LOSS_BY_FILE_SQL = " UNION ALL ".join(
    f"""SELECT l.file_name, '{f}' AS feed,
  (SELECT count(*) FROM {FEED_TABLES[f]} r WHERE r.source_file = l.file_name) AS raw_rows,
  (SELECT count(*) FROM {FEED_TABLES[f]} r WHERE r.source_file = l.file_name
     AND {' AND '.join(f'r.{c} IS NULL' for c in FEED_COLUMNS[f])}) AS empty_rows,
  (SELECT count(*) FROM {FEED_TABLES[f]} r WHERE r.source_file = l.file_name
     AND NOT ({' AND '.join(f'r.{c} IS NULL' for c in FEED_COLUMNS[f])}))
   - (SELECT count(*) FROM kept_{f} k WHERE k.source_file = l.file_name) AS repeated_rows,
  (SELECT count(*) FROM kept_{f} k WHERE k.source_file = l.file_name) AS clean_rows
FROM loadable l WHERE l.feed = '{f}'"""
    for f in FEED_COLUMNS
)
SHIPMENT_FACT_SQL = f"""
SELECT s.shipment_id, s.order_id, s.line_no, o.customer_id, o.order_date, s.product_id, s.supplier_id,
  p.supplier_name, s.carrier_id, c.carrier_name, s.warehouse_id, w.warehouse_name, s.ship_date, s.actual_delivery,
  s.quantity_delivered, s.is_delayed, s.delivery_status, s.effective_delivered_value
FROM shipment_state s
LEFT JOIN order_state o ON s.order_id = o.order_id
LEFT JOIN ({CARRIER_MASTER_CURRENT_SQL}) c ON s.carrier_id = c.carrier_id
LEFT JOIN (SELECT supplier_id, max(supplier_name) AS supplier_name FROM silver_supplier GROUP BY 1) p
  ON s.supplier_id = p.supplier_id
LEFT JOIN (SELECT warehouse_id, max(warehouse_name) AS warehouse_name FROM silver_warehouse GROUP BY 1) w
  ON s.warehouse_id = w.warehouse_id
"""
PRODUCT_ABC_CLASSES_SQL = """
SELECT product_id, CAST(value AS DOUBLE) AS delivered_value, value_rank,
  CASE WHEN value <= 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END
    AS class
FROM (
  SELECT *, row_number() OVER (ORDER BY value DESC, product_id) AS value_rank,
    sum(greatest(value, 0)) OVER () AS total,
    coalesce(sum(greatest(value, 0)) OVER (ORDER BY value DESC, product_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM (SELECT product_id, sum(coalesce(CAST(effective_delivered_value AS DECIMAL(20, 2)), 0)) AS value
        FROM shipment_state WHERE product_id IS NOT NULL GROUP BY product_id))
"""
ORDER_STATUS_HISTORY_SQL = """
SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from, first_file) AS valid_to,
  first_file, reports
FROM (
  SELECT order_id, run, any_value(status) AS status, min(fm) AS valid_from, arg_min(source_file, (fm, source_file)) AS first_file,
    count(*) AS reports
  FROM (
    SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY fm, source_file) AS run FROM (
      SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS starts
      FROM (SELECT order_id, source_file, any_value(fm) AS fm, upper(trim(max(order_status), ' ')) AS status
            FROM order_t GROUP BY order_id, source_file)
      WINDOW w AS (PARTITION BY order_id ORDER BY fm, source_file)))
  GROUP BY order_id, run)
"""
RECORDED_COUNT_CHECK_SQL = (
    "SELECT *, current_raw - recorded_raw AS raw_change, current_clean - recorded_clean AS clean_change FROM ("
    + " UNION ALL ".join(
        f"""SELECT l.file_name, f.feed, CAST(l.raw_count AS BIGINT) AS recorded_raw,
  CASE WHEN regexp_full_match(l.notes, 'raw file count: [0-9]+, clean file count: [0-9]+')
    THEN TRY_CAST(regexp_extract(l.notes, '[0-9]+$') AS BIGINT) END AS recorded_clean,
  (SELECT count(*) FROM {FEED_TABLES[f]} r WHERE r.source_file = l.file_name) AS current_raw,
  (SELECT count(*) FROM (SELECT DISTINCT {', '.join(FEED_COLUMNS[f])}, source_file FROM {FEED_TABLES[f]}
     WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in FEED_COLUMNS[f])})) k WHERE k.source_file = l.file_name) AS current_clean
FROM ingest_ledger l JOIN files f ON l.file_name = f.file_name
WHERE l.layer = 'raw' AND l.status = 'SUCCESS' AND f.feed = '{f}'"""
        for f in FEED_COLUMNS
    )
    + ")"
)
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feed, '{c}' AS column_name, count(*) AS clean_rows,
  count(*) FILTER (WHERE {c} IS NULL{f" OR trim({c}, ' ') = ''" if c in FEED_STRINGS[f] else ''}) AS null_values,
  {f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in FEED_STRINGS[f] else '0'} AS blank_values
FROM kept_{f}"""
    for f in FEED_COLUMNS
    for c in FEED_COLUMNS[f]
)
INACTIVE_PARTNER_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, s.{col} AS partner_id, count(*) AS shipments,
  sum(s.effective_delivered_value) AS delivered_value
FROM silver_shipment s JOIN (
  SELECT {col} FROM (
    SELECT m.{col}, bool_or(NOT m.is_active) AS inactive,
      row_number() OVER (PARTITION BY m.{col} ORDER BY f.modified_at DESC NULLS LAST, m.source_file DESC) AS rn
    FROM silver_{feed} m LEFT JOIN land_files f ON m.source_file = f.file_name
    WHERE m.{col} IS NOT NULL GROUP BY m.{col}, f.modified_at, m.source_file)
  WHERE rn = 1 AND inactive) p ON s.{col} = p.{col}
GROUP BY s.{col}"""
    for kind, feed, col in (("carrier", "carriers", "carrier_id"), ("warehouse", "warehouse", "warehouse_id"))
)
DAYS_OF_COVER_SQL = """
SELECT p.warehouse_id, p.product_id, p.snapshot_date, p.final_quantity_available,
  CAST(coalesce(sum(s.quantity_shipped), 0) AS BIGINT) AS shipped_28d,
  coalesce(sum(s.quantity_shipped), 0) / 28.0 AS daily_rate,
  CASE WHEN coalesce(sum(s.quantity_shipped), 0) <> 0
       THEN p.final_quantity_available / (coalesce(sum(s.quantity_shipped), 0) / 28.0) END AS days_of_cover
FROM inventory_position p LEFT JOIN shipment_state s
  ON s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id
 AND s.ship_date BETWEEN p.snapshot_date - INTERVAL 27 DAY AND p.snapshot_date
WHERE p.snapshot_date IS NOT NULL
GROUP BY p.warehouse_id, p.product_id, p.snapshot_date, p.final_quantity_available
"""

REPLENISHMENT_PLAN_SQL = """
SELECT c.warehouse_id, c.product_id, c.final_quantity_available, c.reorder_point, c.shipped_28d, b.supplier_id, b.lead_time,
  CAST(floor((c.shipped_28d * coalesce(b.lead_time, 0) - 28 * (CAST(c.final_quantity_available AS BIGINT) - c.reorder_point)) / 28) AS BIGINT) + 1
    AS order_quantity
FROM (
  SELECT p.warehouse_id, p.product_id, p.final_quantity_available, p.reorder_point,
    CAST(coalesce(sum(s.quantity_shipped), 0) AS BIGINT) AS shipped_28d
  FROM inventory_position p LEFT JOIN shipment_state s
    ON s.warehouse_id = p.warehouse_id AND s.product_id = p.product_id
   AND s.ship_date BETWEEN p.snapshot_date - INTERVAL 27 DAY AND p.snapshot_date
  WHERE p.snapshot_date IS NOT NULL AND p.final_quantity_available IS NOT NULL AND p.reorder_point IS NOT NULL
  GROUP BY ALL) c
LEFT JOIN (
  SELECT s.product_id, s.supplier_id, lt.lead_time,
    row_number() OVER (PARTITION BY s.product_id ORDER BY count(*) DESC, s.supplier_id) AS place
  FROM shipment_state s
  JOIN (SELECT supplier_id, max(lead_time_days) AS lead_time FROM silver_supplier GROUP BY supplier_id) lt
    ON lt.supplier_id = s.supplier_id AND lt.lead_time >= 0
  GROUP BY s.product_id, s.supplier_id, lt.lead_time) b ON b.product_id = c.product_id AND b.place = 1
WHERE 28 * (CAST(c.final_quantity_available AS BIGINT) - c.reorder_point) <= c.shipped_28d * coalesce(b.lead_time, 0)
"""

_CHANGE_COLUMNS = [
    "order_id", "line_no", "product_id", "supplier_id", "carrier_id", "warehouse_id", "ship_date", "expected_delivery",
    "actual_delivery", "quantity_ordered", "quantity_shipped", "quantity_delivered", "is_delayed", "delivery_status",
    "effective_delivered_value", "lost_in_transit",
]
SHIPMENT_CHANGES_SQL = f"""
SELECT a.shipment_id, CASE WHEN b.shipment_id IS NULL THEN 'insert' ELSE 'update' END AS change,
  {', '.join(f'a.{c}' for c in _CHANGE_COLUMNS)}
FROM shipment_state a LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY fm DESC NULLS LAST, source_file DESC,
    actual_delivery DESC NULLS LAST, quantity_delivered DESC NULLS LAST, {SHIPMENT_TIE}) AS place
  FROM ship_t WHERE fm < TIMESTAMP '2024-04-15') b ON b.shipment_id = a.shipment_id AND b.place = 1
WHERE b.shipment_id IS NULL OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _CHANGE_COLUMNS)}
"""

LOAD_LATENCY_SQL = """
SELECT f.feed, count(*) AS files,
  avg(date_diff('day', CAST(f.modified_at AS DATE), l.processed_date)) AS mean_days,
  max(date_diff('day', CAST(f.modified_at AS DATE), l.processed_date)) AS max_days
FROM files f JOIN ingest_ledger l ON l.file_name = f.file_name AND l.layer = 'raw' AND l.status = 'SUCCESS'
WHERE f.feed IS NOT NULL GROUP BY f.feed
"""

HEADER_DRIFT_SQL = """
SELECT file_name, feed,
  list_sort(list_distinct(list_filter(mine, lambda x: NOT list_contains(theirs, x)))) AS extra_columns,
  list_sort(list_distinct(list_filter(theirs, lambda x: NOT list_contains(mine, x)))) AS missing_columns,
  list_filter(mine, lambda x: list_contains(theirs, x)) <> list_filter(theirs, lambda x: list_contains(mine, x))
    AS reordered,
  has_bom
FROM (
  SELECT r.file_name, r.feed, r.has_bom, string_split(r.header, ',') AS mine, string_split(f.ref_header, ',') AS theirs
  FROM (SELECT file_name, feed, starts_with(header_line, chr(65279)) AS has_bom,
               CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2) ELSE header_line END AS header
        FROM files WHERE feed IS NOT NULL AND header_line IS NOT NULL) r
  JOIN (SELECT feed, arg_min(header, (-n, header)) AS ref_header FROM (
          SELECT feed, CASE WHEN starts_with(header_line, chr(65279)) THEN substr(header_line, 2)
                            ELSE header_line END AS header, count(*) AS n
          FROM files WHERE feed IS NOT NULL AND header_line IS NOT NULL GROUP BY ALL) GROUP BY feed) f
  USING (feed))
"""

QUERY_SQL = {
    "replenishment_plan": REPLENISHMENT_PLAN_SQL,
    "shipment_changes": SHIPMENT_CHANGES_SQL,
    "load_carriers": LOAD_CARRIERS_SQL,
    "load_warehouses": LOAD_WAREHOUSES_SQL,
    "load_suppliers": LOAD_SUPPLIERS_SQL,
    "load_inventory": LOAD_INVENTORY_SQL,
    "load_shipments": LOAD_SHIPMENTS_SQL,
    "load_orders": LOAD_ORDERS_SQL,
    "row_count_audit": ROW_COUNT_AUDIT_SQL,
    "shipment_latest_state": SHIPMENT_LATEST_STATE_SQL,
    "order_latest_status": ORDER_LATEST_STATUS_SQL,
    "carrier_master_current": CARRIER_MASTER_CURRENT_SQL,
    "latest_inventory_position": LATEST_INVENTORY_POSITION_SQL,
    "shipment_delivery_summary": SHIPMENT_DELIVERY_SUMMARY_SQL,
    "carrier_on_time": CARRIER_ON_TIME_SQL,
    "carrier_transit_loss": CARRIER_TRANSIT_LOSS_SQL,
    "supplier_fill_rate": SUPPLIER_FILL_RATE_SQL,
    "supplier_scorecard": SUPPLIER_SCORECARD_SQL,
    "delay_days_distribution": DELAY_DAYS_DISTRIBUTION_SQL,
    "late_rate_by_weekday": LATE_RATE_BY_WEEKDAY_SQL,
    "monthly_delivered_value": MONTHLY_DELIVERED_VALUE_SQL,
    "top_products_by_value": TOP_PRODUCTS_BY_VALUE_SQL,
    "order_delivery_rollup": ORDER_DELIVERY_ROLLUP_SQL,
    "supplier_lead_time_adherence": SUPPLIER_LEAD_TIME_ADHERENCE_SQL,
    "in_transit_aging": IN_TRANSIT_AGING_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "unit_price_failures": UNIT_PRICE_FAILURES_SQL,
    "referential_integrity": REFERENTIAL_INTEGRITY_SQL,
    "daily_order_intake": DAILY_ORDER_INTAKE_SQL,
    "order_mix": ORDER_MIX_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "reorder_candidates": REORDER_CANDIDATES_SQL,
    "stock_status_counts": STOCK_STATUS_COUNTS_SQL,
    "inventory_value_by_warehouse": INVENTORY_VALUE_BY_WAREHOUSE_SQL,
    "inventory_value_by_category": INVENTORY_VALUE_BY_CATEGORY_SQL,
    "availability_mismatch": AVAILABILITY_MISMATCH_SQL,
    "stock_change_between_snapshots": STOCK_CHANGE_BETWEEN_SNAPSHOTS_SQL,
    "warehouse_capacity_use": WAREHOUSE_CAPACITY_USE_SQL,
    "silver_volume_by_batch": SILVER_VOLUME_BY_BATCH_SQL,
    "phone_quality": PHONE_QUALITY_SQL,
    "payment_terms_parse": PAYMENT_TERMS_PARSE_SQL,
    "cross_file_repeats": CROSS_FILE_REPEATS_SQL,
    "cleaning_loss_by_file": CLEANING_LOSS_BY_FILE_SQL,
    "column_null_profile": COLUMN_NULL_PROFILE_SQL,
    "inactive_partner_usage": INACTIVE_PARTNER_USAGE_SQL,
    "days_of_cover": DAYS_OF_COVER_SQL,
    "shipment_fact": SHIPMENT_FACT_SQL,
    "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
    "recorded_count_check": RECORDED_COUNT_CHECK_SQL,
}


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one report: the shared definitions plus its query."""
    return COMMON_SQL + QUERY_SQL[name]
