"""Incremental-load scenarios: first run, rerun, interrupted run, ledger upserts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from feedworks.plans import ingest
from feedworks.plans.loads import silver_rows
from feedworks.sources import ledger as lg
from feedworks.sources.landing import landing_tables, ledger_table
from feedworks.sources.silver import read_silver, work_root

RUN = dt.date(2024, 7, 3)


def _work(spark) -> str:
    return f"{work_root(spark)}/ingest-test-{uuid.uuid4().hex[:8]}"


def test_first_run_matches_plan_and_counts(spark, small_dir):
    work = _work(spark)
    entries = {r.file_name: r for r in ingest.ingest_batch(spark, small_dir, RUN, work_dir=work).collect()}
    planned = {r.file_name: r for r in ingest.planned_outcomes(
        landing_tables(spark, small_dir), lg.conform(ledger_table(spark, small_dir))).collect()}
    assert set(entries) == set(planned)
    for name, e in entries.items():
        p = planned[name]
        assert e.status == p.status
        assert e.layer == "raw" and e.load_mode == "Incremental" and e.processed_date == RUN
        if e.status == "SUCCESS":
            assert e.raw_count == p.raw_count
            assert e.notes == f"raw file count: {p.raw_count}, clean file count: {p.clean_count}"
        else:
            assert e.raw_count == 0
        if e.status == "SKIPPED":
            assert e.notes == "NO ROUTING MATCHED"
        if e.status == "FAILED":
            assert 0 < len(e.notes) <= 300
    # silver holds exactly the cleaned rows of the files loaded now
    shipped = read_silver(spark, f"{work}/silver", "shipment")
    loaded = [n for n, e in entries.items() if e.status == "SUCCESS" and n.startswith("shipments_")]
    expect = silver_rows(landing_tables(spark, small_dir), "shipment", RUN).where(F.col("source_file").isin(loaded))
    assert shipped.count() == expect.count()


def test_rerun_touches_only_unfinished_files(spark, small_dir):
    work = _work(spark)
    second = {r.file_name: r for r in ingest.ingest_rerun(spark, small_dir, RUN, work_dir=work).collect()}
    store = lg.LedgerStore(spark, f"{work}/ledger")
    first_outcomes = spark.read.parquet(f"{work}/first/outcomes-{RUN:%Y%m%d}-*")
    first = {r.file_name: r for r in first_outcomes.collect()}
    assert set(second) == {n for n, r in first.items() if r.status != "SUCCESS"}
    for n, r in second.items():
        assert (r.status, r.raw_count, r.notes) == (first[n].status, first[n].raw_count, first[n].notes)
    assert store.current_version() == 2
    per_file = read_silver(spark, f"{work}/silver", "shipment").groupBy("source_file").count().collect()
    assert all(r["count"] > 0 for r in per_file)


def test_interrupted_run_is_replaced_by_the_retry(spark, small_dir):
    work = _work(spark)
    retry = RUN + dt.timedelta(days=2)
    rows = ingest.resume_interrupted_load(spark, small_dir, RUN, retry, work_dir=work)
    assert rows.where(F.col("load_date") != F.lit(retry)).count() == 0
    fresh = _work(spark)
    ingest.ingest_batch(spark, small_dir, retry, work_dir=fresh)
    clean = read_silver(spark, f"{fresh}/silver", "shipment").select(*rows.columns)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)
    ledger = lg.LedgerStore(spark, f"{work}/ledger").read()
    loaded = ledger.where((F.col("status") == "SUCCESS") & F.col("file_name").startswith("shipments_"))
    assert loaded.groupBy("file_name").count().where("count > 1").count() == 0


def test_upsert_is_idempotent_and_keeps_null_keys(spark):
    schema = lg.LEDGER_SCHEMA
    d = dt.date(2024, 1, 1)
    target = spark.createDataFrame(
        [("a.csv", d, "Incremental", "FAILED", "raw", 0, "x"), ("a.csv", d, "Incremental", "SUCCESS", "silver", 0, ""),
         (None, d, "Incremental", "SKIPPED", "raw", 0, "n")],
        schema,
    )
    source = spark.createDataFrame(
        [("a.csv", RUN, "Incremental", "SUCCESS", "raw", 5, "raw file count: 5, clean file count: 4"),
         ("b.csv", RUN, "Incremental", "SKIPPED", "raw", 0, "NO ROUTING MATCHED"),
         (None, RUN, "Incremental", "SKIPPED", "raw", 0, "n")],
        schema,
    )
    once = sorted(map(tuple, lg.upsert_ledger(target, source).collect()), key=str)
    twice = sorted(map(tuple, lg.upsert_ledger(lg.upsert_ledger(target, source), source).collect()), key=str)
    assert len(once) == 5
    assert ("a.csv", RUN, "Incremental", "SUCCESS", "raw", 5, "raw file count: 5, clean file count: 4") in once
    assert ("a.csv", d, "Incremental", "SUCCESS", "silver", 0, "") in once
    assert len(twice) == 6  # the NULL-keyed source row never matches, so it is inserted again


def test_ledger_versions_are_read_whole(spark):
    store = lg.LedgerStore(spark, _work(spark))
    assert store.current_version() == 0 and store.read().count() == 0
    row = [("a.csv", RUN, "Incremental", "SUCCESS", "raw", 1, "n")]
    store.commit(spark.createDataFrame(row, lg.LEDGER_SCHEMA))
    store.upsert(spark.createDataFrame([("b.csv", RUN, "Incremental", "FAILED", "raw", 0, "e")], lg.LEDGER_SCHEMA))
    assert store.current_version() == 2
    assert sorted(r.file_name for r in store.read().collect()) == ["a.csv", "b.csv"]


def test_a_failing_file_is_isolated(spark, small_dir, monkeypatch):
    work = _work(spark)
    landing = landing_tables(spark, small_dir)
    files = ingest.planned_outcomes(landing, lg.conform(ledger_table(spark, small_dir)))
    feed = "orders"
    shipments = sorted(r.file_name for r in files.where(f"status = 'SUCCESS' AND feed = '{feed}'").collect())
    assert len(shipments) >= 2
    bad = sorted(r.file_name for r in files.where(f"status = 'SUCCESS' AND feed = '{feed}' AND raw_count > 0").collect())[0]
    real_save = ingest.replace_files

    def flaky_save(df, root, table, files):
        # Simulated storage failure for one file only.
        if table == feed and df.where(F.col("source_file") == bad).limit(1).count():
            raise OSError(f"simulated write failure for {bad}")
        return real_save(df, root, table, files)

    monkeypatch.setattr(ingest, "replace_files", flaky_save)
    store = lg.LedgerStore(spark, f"{work}/ledger", seed=ledger_table(spark, small_dir))
    try:
        ingest.run_incremental_load(spark, landing, store, f"{work}/silver", RUN, work)
        raised = False
    except ingest.IngestFailed:
        raised = True
    assert raised
    ledger = {r.file_name: r for r in store.read().where("layer = 'raw'").collect()}
    assert ledger[bad].status == "FAILED" and "simulated write failure" in ledger[bad].notes
    for name in shipments:
        if name != bad:
            assert ledger[name].status == "SUCCESS"
    from feedworks.sources import fs

    assert f"source_file={bad}" not in fs.list_names(spark, f"{work}/silver/{feed}")


def test_one_bad_file_among_many_costs_few_writes():
    files, sizes = [f"{i}.csv" for i in range(64)], []

    def write(some: list[str]) -> None:
        sizes.append(len(some))
        if "37.csv" in some:
            raise OSError("made up")

    assert ingest.write_in_halves(files, write, OSError("all")) == {"37.csv": "OSError: made up"}
    assert len(sizes) == 12
    assert ingest.write_in_halves(["a.csv"], write, OSError("all")) == {"a.csv": "OSError: all"}
