"""How often files are read, over small input made up for these tests."""

from __future__ import annotations

import datetime as dt

from feedworks.operators.feeds import ORDERS
from feedworks.sources.landing import checked_headers, read_feed_files
from feedworks.sources.silver import read_silver_files, save_batch


def test_files_with_other_headers_share_a_scan(spark, tmp_path, capsys):
    texts = {
        "orders_1.csv": ("order_id,customer_id,order_date", "1,10.0,2024-05-01"),
        "orders_2.csv": ("note,order_date,order_id", "late,2024-05-02,2"),
        "orders_3.csv": ("customer_id,order_id", "x,3"),
    }
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    rows = read_feed_files(spark, [(f"{tmp_path}/{name}", header) for name, (header, _) in texts.items()], ORDERS)
    found = rows.select("order_id", "customer_id", "order_date", "note", "rejected", "source_file").collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 10, dt.date(2024, 5, 1), None, None, "orders_1.csv"),
        (2, None, dt.date(2024, 5, 2), "late", None, "orders_2.csv"),
        (3, None, None, None, ["customer_id=x"], "orders_3.csv"),
    ]
    rows.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1


def test_each_text_is_converted_once(spark, tmp_path, capsys):
    (tmp_path / "orders_1.csv").write_text("order_id,customer_id,order_date\n1.0,x,2024-13-01\n")
    rows = read_feed_files(spark, [(f"{tmp_path}/orders_1.csv", "order_id,customer_id,order_date")], ORDERS)
    assert [tuple(r) for r in rows.select("order_id", "customer_id", "order_date", "rejected").collect()] == [
        (1, None, None, ["customer_id=x", "order_date=2024-13-01"])
    ]
    rows.explain()
    # Only the two whole-number columns need it.
    assert capsys.readouterr().out.count("regexp_replace(") == 2


def test_rows_are_counted_while_headers_are_checked(spark, tmp_path, capsys):
    texts = {"orders_1.csv": "order_id,note\n1,a\n\n \t\n,\norder_id,note\n", "orders_2.csv": "order_id\n", "orders_3.csv": "order_id\r\n7"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    checked = checked_headers(spark, [f"{tmp_path}/{name}" for name in texts]).collect()
    counted = {r.path.rsplit("/", 1)[1]: r.rows for r in checked}
    rows = read_feed_files(spark, [(r.path, r.header_line) for r in checked], ORDERS)
    assert counted == {"orders_1.csv": 3, "orders_2.csv": 0, "orders_3.csv": 1}
    assert {r.source_file: r["count"] for r in rows.groupBy("source_file").count().collect()} == {"orders_1.csv": 3, "orders_3.csv": 1}
    rows.explain()
    assert "ExistingRDD" not in capsys.readouterr().out  # that would start Python workers for a row per file


def test_silver_rows_of_files_with_odd_names(spark, tmp_path):
    names = ["a b.csv", "a=1%20#'[x]{y}^.csv", "ü:?*.csv", "plain.csv"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, source_file string")
    save_batch(rows, str(tmp_path), "orders")
    found = read_silver_files(spark, str(tmp_path), "orders", rows.schema, [*names[:3], "missing.csv"])
    assert sorted(tuple(r) for r in found.collect()) == list(enumerate(names[:3]))


def test_reports_are_shuffled_once(spark):
    from feedworks.operators.current_state import reports_by_key

    rows = spark.createDataFrame([(1, "a", 5), (1, "a", 7), (1, "b", 6), (2, "b", 1)], "id long, source_file string, n int")
    found = reports_by_key(rows, ["id"], [rows.source_file, rows.n], ["n"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.id: (r.latest.row.n, r.files) for r in found.collect()} == {1: (6, {"a": 2, "b": 1}), 2: (1, {"b": 1})}
