"""Loads that meet bad values, empty redeliveries and interrupted commits; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedworks.operators.feeds import FEEDS
from feedworks.plans import ingest, quality, shipments
from feedworks.sources import ledger as lg
from feedworks.plans.loads import load_with_rejects
from feedworks.sources.landing import Landing, landing_csv, list_landing_files, read_raw_csv
from feedworks.sources.silver import read_silver, replace_files

DAY = dt.date(2024, 7, 3)
HEADER = ",".join(f.name for f in FEEDS["orders"].schema.fields)


def test_csv_load_loses_no_value_and_no_column(spark, tmp_path):
    names = HEADER.split(",")
    values = {"order_id": "5x", "customer_id": "4.0", "order_date": "01/02/2024", "currency": " EUR", "total_amount": "7.5"}
    good = values | {"order_id": "6", "order_date": "2024-02-01"}
    lines = [",".join(v.get(n, "") for n in names) + f",{promo}" for v, promo in ((values, "SPRING"), (good, ""))]
    (tmp_path / "orders_ams_20240201.csv").write_text("\n".join([HEADER + ",promo_code", *lines]) + "\n")
    rows = {r["order_id"]: r for r in landing_csv(spark, str(tmp_path)).rows("orders").collect()}
    assert rows[None]["rejected"] == ["order_date=01/02/2024", "order_id=5x"]
    assert rows[None]["promo_code"] == "SPRING" and rows[None]["customer_id"] == 4 and rows[None]["currency"] == " EUR"
    assert rows[6]["rejected"] is None and rows[6]["order_date"] == dt.date(2024, 2, 1) and rows[6]["total_amount"] == 7.5


def test_listing_holds_names_that_spark_hides(spark, tmp_path):
    names = ["_inventory_snapshot_nor00.csv", "orders_ams_20240201.csv"]
    for name in [*names, "_notes.txt"]:
        (tmp_path / name).write_text(HEADER + "\n1,2\n")
    listed = {r["file_name"]: r for r in list_landing_files(spark, str(tmp_path)).collect()}
    assert sorted(listed) == names
    hidden, plain = listed[names[0]], listed[names[1]]
    assert hidden["size_bytes"] == plain["size_bytes"] and abs(hidden["modified_at"] - plain["modified_at"]).seconds < 60
    assert hidden["path"].startswith("file:/") and plain["header_line"] == HEADER


def test_large_csv_file_is_read_in_parts(spark, tmp_path):
    (tmp_path / "orders_ams_20240201.csv").write_text(HEADER + "\n" + "1,2,2024-02-01\n" * 60_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = landing_csv(spark, str(tmp_path)).rows("orders")
        assert rows.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_interrupted_ledger_commit_does_not_block_the_next(spark, tmp_path):
    store = lg.LedgerStore(spark, str(tmp_path / "ledger"))
    entry = ("a.csv", DAY, "Incremental", "SUCCESS", "raw", 1, "")
    ledger = spark.createDataFrame([entry], "file_name string, processed_date date, load_mode string, status string, layer string, raw_count long, notes string")
    assert store.commit(ledger) == 1
    (tmp_path / "ledger" / "v000002").mkdir()
    assert store.read().count() == 1
    assert store.commit(ledger) == 3 and store.current_version() == 3


def test_empty_redelivery_leaves_no_old_rows(spark, tmp_path):
    names = ["orders_ams_20240201.csv", "orders_ams_20240202.csv"]
    listing = spark.createDataFrame(
        [(n, f"/landing/{n}", 1, dt.datetime(2024, 2, 2), HEADER) for n in names],
        "file_name string, path string, size_bytes long, modified_at timestamp_ntz, header_line string",
    )
    one = spark.range(4).select(
        *[(F.col("id") if f.name == "order_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEEDS["orders"].schema.fields],
        F.when(F.col("id") < 2, names[0]).otherwise(names[1]).alias("source_file"),
    )
    feeds = {"orders": FEEDS["orders"]}
    load = lambda rows, ledger, day: ingest.run_incremental_load(
        spark, Landing(files=listing, feeds={"orders": rows}), lg.LedgerStore(spark, f"{tmp_path}/{ledger}"),
        f"{tmp_path}/silver", day, str(tmp_path), feeds=feeds,
    )
    load(one, "first", DAY)
    result = load(one.where(F.col("source_file") == names[1]), "second", DAY + dt.timedelta(days=1))
    silver = read_silver(spark, f"{tmp_path}/silver", "orders").collect()
    assert sorted((r["order_id"], r["source_file"]) for r in silver) == [(2, names[1]), (3, names[1])]
    assert {r["status"] for r in result.entries.collect()} == {"SUCCESS"}


def _tables(spark, small_dir, folder, **changed):
    """A copy of the small tables with some of them replaced."""
    for name in ("files", "carriers", "warehouses", "suppliers", "shipments", "orders", "inventory"):
        table = spark.read.parquet(f"{small_dir}/land_{name}.parquet")
        changed.get(name, lambda t: t)(table).write.parquet(f"{folder}/land_{name}.parquet")
    spark.read.parquet(f"{small_dir}/ingest_ledger.parquet").write.parquet(f"{folder}/ingest_ledger.parquet")
    return str(folder)


def test_integrity_reports_every_relation_without_shipments(spark, small_dir, tmp_path):
    folder = _tables(spark, small_dir, tmp_path, shipments=lambda t: t.limit(0))
    found = {tuple(r) for r in shipments.referential_integrity(spark, folder).collect()}
    assert found == {(n, 0, 0, 0) for n in ("carrier", "warehouse", "supplier", "order", "product")}


def test_repeats_across_files_compare_delivered_values(spark, small_dir, tmp_path):
    def carriers(table):
        names = [r[0] for r in table.select("source_file").where("source_file like 'carriers.csv%'").distinct().orderBy("source_file").collect()]
        rows = [(1, "A", 0, names[0]), (1, "A", 2, names[-1]), (2, "B", 1, names[0]), (2, "B", 1, names[-1])]
        made = spark.createDataFrame(rows, "carrier_id long, carrier_name string, is_active int, source_file string")
        return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])

    found = {r["feed"]: tuple(r)[1:] for r in quality.cross_file_repeats(spark, _tables(spark, small_dir, tmp_path, carriers=carriers)).collect()}
    assert found["carriers"] == (1, 2, 2)


def test_line_breaks_in_quotes_are_kept_or_fail(spark, tmp_path):
    from feedworks.operators.catalog import file_catalog

    # Made-up files: a line break inside quotes, a quote that never ends, and a lone quote that is plain text.
    head = "order_id,note,more\n"
    (tmp_path / "orders_1.csv").write_text(head + '1,"a\nb",x\n2,c,y\n')
    (tmp_path / "orders_2.csv").write_text(head + '3,"a,x\n4,c,y\n')
    (tmp_path / "orders_3.csv").write_text(head + '5,7" pipe,"say ""hi"""\n')
    for multi_line, bad, ids in ((False, {"orders_1.csv", "orders_2.csv"}, ["5"]), (True, {"orders_2.csv"}, ["1", "2", "5"])):
        landing = landing_csv(spark, str(tmp_path), multi_line=multi_line)
        rows = {str(r["order_id"]): r for r in landing.rows("orders").collect()}
        assert sorted(rows) == ids and rows["5"]["more"] == 'say "hi"'
        assert {r["file_name"] for r in file_catalog(landing.files).where("unclosed_quote and not valid").collect()} == bad
    assert rows["1"]["note"] == "a\nb" and rows["1"]["more"] == "x"


def test_headers_may_be_quoted(spark, tmp_path):
    quoted_names = ",".join(f'"{n}"' for n in HEADER.split(",")) + ',"said ""hi, you"""'
    (tmp_path / "orders_ams_20240201.csv").write_text(quoted_names + "\n7,8,2024-02-01,,,,,,,x\n")
    (tmp_path / "carriers.csv").write_text('"carrier_id","is_active"\n5,1\n')
    landing = landing_csv(spark, str(tmp_path))
    row = landing.rows("orders").first()
    assert (row["order_id"], row["customer_id"], row["order_date"], row['said "hi, you"']) == (7, 8, dt.date(2024, 2, 1), "x")
    assert ingest.pending_catalog(landing, spark.createDataFrame([], lg.LEDGER_SCHEMA)).where("valid").count() == 2


def test_text_stays_as_delivered_when_another_file_has_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,n\n007,1\n")
    (tmp_path / "b.csv").write_text("n,code\n2.5,B7\n")
    rows = read_raw_csv(spark, [str(tmp_path / n) for n in ("a.csv", "b.csv")])
    assert {(r["code"], r["n"], r["source_file"]) for r in rows.collect()} == {("007", 1.0, "a.csv"), ("B7", 2.5, "b.csv")}


def test_emptied_file_has_no_rows_for_any_reader(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a b.csv"), (2, "a b.csv"), (3, "c.csv"), (4, "d.csv")], "n int, source_file string")
    files = rows.select("source_file").distinct()
    path = replace_files(rows, str(tmp_path), "t", files)
    replace_files(rows.where("n = 3").withColumn("n", F.lit(30)), str(tmp_path), "t", files.where("source_file != 'd.csv'"))
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(30, "c.csv"), (4, "d.csv")}


def test_misfits_are_set_aside_and_replaced_with_their_file(spark, tmp_path):
    landing_dir, silver = tmp_path / "in", str(tmp_path / "out")
    landing_dir.mkdir()
    file = landing_dir / "orders_ams_20240201.csv"
    file.write_text(HEADER + ",promo\n5x,4.0,01/02/2024,1=1,,,,,,A\n5x,4.0,01/02/2024,1=1,,,,,,A\n5y,4.0,,,,,,,,A\n6,,,,,,,,,\n")
    rows, rejects = load_with_rejects(landing_csv(spark, str(landing_dir)), "orders", DAY, silver)
    assert sorted((r["order_id"] or 0, r["customer_id"], r["promo"], r["rejected"]) for r in rows.collect()) == [
        (0, 4, "A", ["order_date=01/02/2024", "order_id=5x", "total_amount=1=1"]), (0, 4, "A", ["order_id=5y"]), (6, None, None, []),
    ]
    assert {(r["column"], r["value"], r["source_file"]) for r in rejects.collect()} == {
        (c, v, file.name) for c, v in (("order_date", "01/02/2024"), ("order_id", "5x"), ("total_amount", "1=1"), ("order_id", "5y"))
    }
    file.write_text(HEADER + ",promo\n5,4,,,,,,,,\n")
    rows, rejects = load_with_rejects(landing_csv(spark, str(landing_dir)), "orders", DAY, silver)
    assert rows.count() == 1 and rejects.count() == 0
