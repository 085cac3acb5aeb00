"""The incremental batch load and its bookkeeping reports.

One run: list landing files, subtract finished ones using the ledger, route
each pending file by name, check its header, clean and write each feed's rows
to its silver table (replacing only those files' partitions), then record one
ledger outcome per file and commit the new ledger version.

The run is set-based: every feed is loaded by one multi-file scan, one shuffle
and one write, however many files are pending, and the ledger is committed
once per run. Work for a file is written before its outcome is recorded, so a
crash at any point is repaired by simply running again: unrecorded files are
still pending and their partitions are replaced, not appended.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.catalog import file_catalog
from feedworks.operators.feeds import FEEDS, FeedSpec, route_feed
from feedworks.operators.hygiene import SOURCE_FILE, quoted
from feedworks.operators.profile import file_profile, profile_files
from feedworks.plans.loads import DEFAULT_RUN_DATE, feed_input, silver_rows
from feedworks.sources import ledger as lg
from feedworks.sources.landing import Landing, csv_listing, landing_tables, ledger_table
from feedworks.sources.silver import fresh_dir, read_silver, replace_files

log = logging.getLogger(__name__)

def missing_note(missing: str) -> F.Column:
    """Why a routed file is not valid: columns it lacks, or else an unclosed quote."""
    lacks = F.concat(F.lit("missing required columns: "), F.array_join(F.col(missing), ", "))
    return F.when(F.size(missing) > 0, lacks).otherwise("unclosed quote")


def pending_catalog(landing: Landing, ledger: DataFrame) -> DataFrame:
    """Pending files with feed, header check and the status they will get if loading works."""
    pending = lg.pending_files(landing.files, ledger)
    cat = file_catalog(pending)
    status = (
        F.when(F.col("feed").isNull(), F.lit(lg.SKIPPED))
        .when(~F.col("valid"), F.lit(lg.FAILED))
        .otherwise(F.lit(lg.SUCCESS))
    )
    return cat.withColumn("status", status).withColumn(
        "error", F.when(F.col("feed").isNotNull() & ~F.col("valid"), missing_note("missing_columns"))
    )


def _loadable(catalog: DataFrame, feed: str) -> DataFrame:
    return catalog.where((F.col("feed") == feed) & (F.col("status") == lg.SUCCESS)).select(
        F.col("file_name").alias(SOURCE_FILE)
    )


def feed_rows_of(landing: Landing, catalog: DataFrame, feed: str) -> DataFrame:
    raw = landing.rows(feed)
    return raw.join(_loadable(catalog, feed), SOURCE_FILE, "left_semi").select(
        [quoted(c) for c in raw.columns]
    )


def planned_outcomes(
    landing: Landing, ledger: DataFrame, feeds: Mapping[str, FeedSpec] = FEEDS
) -> DataFrame:
    """Per pending file: feed, status, raw and clean row counts and error, without writing."""
    catalog = pending_catalog(landing, ledger)
    profiles = None
    for name in feeds:
        prof = file_profile(feed_rows_of(landing, catalog, name))
        profiles = prof if profiles is None else profiles.unionByName(prof)
    counted = profile_files(catalog, profiles)
    return counted.select(
        "file_name",
        "feed",
        "status",
        F.col("raw_rows").alias("raw_count"),
        F.col("clean_rows").alias("clean_count"),
        "error",
    )


def run_summary_rows(listing: DataFrame, ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: files listed, already successful or failed, queued, then processed/skipped/failed.

    Each input contributes tagged rows to one union that a single aggregate counts,
    so the summary is one job with no join.
    """
    tagged = (
        csv_listing(listing).select(F.lit("listed").alias("tag"), "file_name")
        .unionByName(lg.files_with_status(ledger, lg.SUCCESS).select(F.lit("success").alias("tag"), "file_name"))
        .unionByName(lg.files_with_status(ledger, lg.FAILED).select(F.lit("failed_before").alias("tag"), "file_name"))
        .unionByName(lg.pending_files(listing, ledger).select(F.lit("queued").alias("tag"), "file_name"))
        .unionByName(outcomes.select(F.col("status").alias("tag"), "file_name"))
    )
    tag = F.col("tag")
    return tagged.agg(
        F.count_if(tag == "listed").alias("files_listed"),
        F.count_if(tag == "success").alias("success_before"),
        F.count_if(tag == "failed_before").alias("failed_before"),
        F.count_if(tag == "queued").alias("queued"),
        F.count_if(tag == lg.SUCCESS).alias("processed"),
        F.count_if(tag == lg.SKIPPED).alias("skipped"),
        F.count_if(tag == lg.FAILED).alias("failed"),
        F.count_if(tag.isin(lg.SUCCESS, lg.SKIPPED, lg.FAILED)).alias("total"),
    )


@dataclass
class IngestResult:
    entries: DataFrame
    summary: DataFrame
    ledger_version: int
    failed: int


class IngestFailed(RuntimeError):
    pass


def run_incremental_load(
    spark: SparkSession,
    landing: Landing,
    store: lg.LedgerStore,
    silver_root: str,
    run_date: _dt.date,
    work_dir: str,
    feeds: Mapping[str, FeedSpec] = FEEDS,
    raise_on_failure: bool = True,
    stop_before_record: bool = False,
) -> IngestResult | None:
    """Load every pending file and record the outcomes; see the module docstring.

    A feed whose write job fails marks its files FAILED with the error text and
    does not stop the other feeds. ``stop_before_record`` ends the run right after
    the silver writes, as a crash there would (used to exercise recovery).
    """
    ledger = store.read()
    catalog = pending_catalog(landing, ledger)
    write_errors: dict[str, str] = {}
    schemas = {}
    for name, spec in feeds.items():
        rows = spec.clean(feed_rows_of(landing, catalog, name), run_date)
        schemas[name] = rows.schema
        try:
            replace_files(rows, silver_root, name, _loadable(catalog, name))
        except Exception as exc:  # a bad feed must not stop the others
            log.warning("feed %s failed to load, looking for the files at fault: %s", name, exc)
            files = [r[SOURCE_FILE] for r in _loadable(catalog, name).collect()]

            def write(some: list[str], rows=rows, name=name) -> None:
                chosen = spark.createDataFrame([(f,) for f in some], f"{SOURCE_FILE} string")
                replace_files(rows.join(chosen, SOURCE_FILE, "left_semi").select(rows.columns), silver_root, name, chosen)

            write_errors.update(write_in_halves(files, write, exc))
    if stop_before_record:
        return None

    raw_counts = None
    clean_counts = None
    for name in feeds:
        loaded = _loadable(catalog, name)
        rc = feed_rows_of(landing, catalog, name).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("raw_count"))
        raw_counts = rc if raw_counts is None else raw_counts.unionByName(rc)
        silver = read_silver(spark, silver_root, name, schemas[name]).join(loaded, SOURCE_FILE, "left_semi")
        cc = silver.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("clean_count"))
        clean_counts = cc if clean_counts is None else clean_counts.unionByName(cc)

    outcomes = catalog.join(raw_counts.withColumnRenamed(SOURCE_FILE, "file_name"), "file_name", "left")
    if clean_counts is not None:
        outcomes = outcomes.join(clean_counts.withColumnRenamed(SOURCE_FILE, "file_name"), "file_name", "left")
    else:
        outcomes = outcomes.withColumn("clean_count", F.lit(None).cast("bigint"))
    if write_errors:
        errs = spark.createDataFrame(list(write_errors.items()), "file_name string, write_error string")
        outcomes = outcomes.join(errs, "file_name", "left")
        failed_write = (F.col("status") == lg.SUCCESS) & F.col("write_error").isNotNull()
        outcomes = outcomes.withColumns(
            {
                "status": F.when(failed_write, F.lit(lg.FAILED)).otherwise(F.col("status")),
                "error": F.coalesce(F.col("error"), F.col("write_error")),
            }
        )
    entries = lg.ledger_entries(outcomes, run_date)

    # Freeze this run's outcomes before the ledger commit reads them.
    outcome_path = f"{work_dir.rstrip('/')}/outcomes-{run_date:%Y%m%d}-{uuid.uuid4().hex[:12]}"
    entries.write.parquet(outcome_path)
    entries = spark.read.schema(lg.LEDGER_SCHEMA).parquet(outcome_path)
    version = store.upsert(entries)

    summary = run_summary_rows(landing.files, ledger, entries)
    stats = summary.first().asDict()
    log.info("incremental load %s: %s", run_date, stats)
    if raise_on_failure and stats["failed"]:
        raise IngestFailed(f"{stats['failed']} file(s) failed to load on {run_date}")
    return IngestResult(entries=entries, summary=summary, ledger_version=version, failed=stats["failed"])


def write_in_halves(files: list[str], write: Callable[[list[str]], None], error: Exception) -> dict[str, str]:
    """Write all it can of ``files``, which failed together with ``error``; returns the error of each bad file.

    A set that fails is halved, so one bad file among many costs two jobs each time
    their number doubles. Only file names are held.
    """
    if len(files) < 2:
        return {f: f"{type(error).__name__}: {error}" for f in files}
    errors, middle = {}, len(files) // 2
    for half in (files[:middle], files[middle:]):
        try:
            write(half)
        except Exception as exc:
            errors |= write_in_halves(half, write, exc)
    return errors


def _job_paths(spark: SparkSession, work_dir: str | None) -> tuple[str, str, str]:
    root = (work_dir or fresh_dir(spark, "ingest")).rstrip("/")
    return root, f"{root}/silver", f"{root}/ledger"


def ingest_batch(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    work_dir: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run one incremental load over a bronze landing folder; returns this run's ledger rows.

    Silver tables and ledger versions go under ``work_dir`` (default: a new folder
    under the session's checkpoint folder); the folder's own ledger table seeds
    the first version.
    """
    root, silver_root, ledger_root = _job_paths(spark, work_dir)
    store = lg.LedgerStore(spark, ledger_root, seed=ledger_table(spark, sf_dir))
    result = run_incremental_load(
        spark, landing_tables(spark, sf_dir), store, silver_root, run_date, root,
        raise_on_failure=raise_on_failure,
    )
    return result.entries


def ingest_rerun(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the load twice with the same date and ledger; returns the second run's ledger rows."""
    root, silver_root, ledger_root = _job_paths(spark, work_dir)
    store = lg.LedgerStore(spark, ledger_root, seed=ledger_table(spark, sf_dir))
    landing = landing_tables(spark, sf_dir)
    run_incremental_load(spark, landing, store, silver_root, run_date, f"{root}/first", raise_on_failure=False)
    second = run_incremental_load(
        spark, landing, store, silver_root, run_date, f"{root}/second", raise_on_failure=False
    )
    return second.entries


def resume_interrupted_load(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    retry_date: _dt.date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """A run that stops after its silver writes, then a complete retry; returns silver shipments."""
    retry_date = retry_date or run_date + _dt.timedelta(days=1)
    root, silver_root, ledger_root = _job_paths(spark, work_dir)
    store = lg.LedgerStore(spark, ledger_root, seed=ledger_table(spark, sf_dir))
    landing = landing_tables(spark, sf_dir)
    run_incremental_load(
        spark, landing, store, silver_root, run_date, f"{root}/stopped", stop_before_record=True
    )
    run_incremental_load(
        spark, landing, store, silver_root, retry_date, f"{root}/retry", raise_on_failure=False
    )
    return silver_rows(landing_tables(spark, sf_dir, silver_root), "shipment", retry_date).select(
        "shipment_id", "source_file", "is_delayed", "delivery_status",
        "effective_delivered_value", "lost_in_transit", "load_date", "batch_id",
    )


def upsert_ledger(
    spark: SparkSession,
    sf_dir: str,
    run_date: _dt.date = DEFAULT_RUN_DATE,
    work_dir: str | None = None,
) -> DataFrame:
    """The ledger after merging one run's outcomes into it (committed as a new version)."""
    root, silver_root, ledger_root = _job_paths(spark, work_dir)
    store = lg.LedgerStore(spark, ledger_root, seed=ledger_table(spark, sf_dir))
    run_incremental_load(
        spark, landing_tables(spark, sf_dir), store, silver_root, run_date, root, raise_on_failure=False
    )
    return store.read()


def run_summary(spark: SparkSession, sf_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One-row summary of the incremental run that ``run_date`` would perform."""
    landing = landing_tables(spark, sf_dir)
    ledger = lg.conform(ledger_table(spark, sf_dir))
    outcomes = planned_outcomes(landing, ledger)
    return run_summary_rows(landing.files, ledger, outcomes)


def row_count_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per loadable file before and after cleaning; files without rows count 0."""
    landing = landing_tables(spark, sf_dir)
    return file_counts(landing).select(
        "file_name", "feed", F.col("raw_rows").alias("raw_count"), F.col("clean_rows").alias("clean_count")
    )


def cleaning_loss_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loadable file: raw rows, empty rows, in-file repeats and rows kept."""
    landing = landing_tables(spark, sf_dir)
    return file_counts(landing).select(
        "file_name", "feed", "raw_rows", "empty_rows", "repeated_rows", "clean_rows"
    )


def recorded_count_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of each loaded file now, against the counts its ledger entry recorded.

    The clean count stands in the entry's note; it is NULL where the note has another form.
    """
    landing = landing_tables(spark, sf_dir)
    noted = F.regexp_extract("notes", r"^raw file count: [0-9]+, clean file count: ([0-9]+)\z", 1)
    recorded = (
        ledger_table(spark, sf_dir)
        .where((F.col("layer") == "raw") & (F.col("status") == lg.SUCCESS))
        .join(landing.files.select("file_name"), "file_name", "left_semi")
        .select(
            "file_name", route_feed("file_name").alias("feed"), F.col("raw_count").cast("bigint").alias("recorded_raw"),
            noted.try_cast("bigint").alias("recorded_clean"),
        )
        .where(F.col("feed").isNotNull())
    )
    profiles = reduce(DataFrame.unionByName, [file_profile(landing.rows(name)) for name in FEEDS])
    return profile_files(recorded, profiles).select(
        "file_name", "feed", "recorded_raw", "recorded_clean",
        F.col("raw_rows").alias("current_raw"), F.col("clean_rows").alias("current_clean"),
        (F.col("raw_rows") - F.col("recorded_raw")).alias("raw_change"),
        (F.col("clean_rows") - F.col("recorded_clean")).alias("clean_change"),
    )


def file_counts(landing: Landing, feeds: Mapping[str, FeedSpec] = FEEDS) -> DataFrame:
    """Profiles of every routed file whose header passes, zeros for files without rows."""
    cat = file_catalog(landing.files, feeds).where(F.col("valid"))
    profiles = None
    for name in feeds:
        prof = file_profile(feed_input(landing, name))
        profiles = prof if profiles is None else profiles.unionByName(prof)
    return profile_files(cat.select("file_name", "feed"), profiles)
