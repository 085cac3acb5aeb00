"""The ingest ledger: the latest outcome per (file_name, layer).

The ledger decides what an incremental run loads: a file whose raw-layer
outcome is SUCCESS is never loaded again; new, FAILED and SKIPPED files are.

Without a transactional table format, commits are versioned folders: a new
ledger is written whole to ``v<N+1>`` and becomes visible only once Spark's job
commit has written its ``_SUCCESS`` marker. Readers take the highest complete
version, so they see either the old or the new ledger, never a mix. The path
being read is never overwritten. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.feeds import ddl_schema

from feedworks.sources import fs

LEDGER_SCHEMA = ddl_schema(
    "file_name string, processed_date date, load_mode string, status string, layer string, "
    "raw_count bigint, notes string"
)
LEDGER_KEYS = ("file_name", "layer")
RAW_LAYER = "raw"
LOAD_MODE = "Incremental"
SUCCESS, FAILED, SKIPPED = "SUCCESS", "FAILED", "SKIPPED"
NO_ROUTE_NOTE = "NO ROUTING MATCHED"
NOTE_LIMIT = 300


def conform(ledger: DataFrame) -> DataFrame:
    """Ledger columns in their declared order and types."""
    return ledger.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def files_with_status(ledger: DataFrame, status: str, layer: str = RAW_LAYER) -> DataFrame:
    """Distinct file names the ledger records with exactly this status in this layer."""
    return (
        ledger.where((F.col("status") == status) & (F.col("layer") == layer))
        .select("file_name")
        .distinct()
    )


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed '.csv' files an incremental run must process: new, failed or skipped.

    A file is finished only while its raw-layer outcome is SUCCESS; a FAILED
    mark always makes it pending again. Both sides are anti-joins, so Spark can
    broadcast the small ledger side or shuffle both when the listing is huge.
    """
    csv = listing.where(F.col("file_name").endswith(".csv"))
    done = files_with_status(ledger, SUCCESS).join(
        files_with_status(ledger, FAILED), "file_name", "left_anti"
    )
    return csv.join(done, "file_name", "left_anti")


def ledger_entries(outcomes: DataFrame, run_date: _dt.date, load_mode: str = LOAD_MODE) -> DataFrame:
    """Ledger rows from per-file outcomes.

    ``outcomes`` has ``file_name``, ``status`` and, as relevant, ``raw_count``,
    ``clean_count`` and ``error``. SKIPPED rows get the no-route note, SUCCESS rows
    both counts, FAILED rows the first 300 characters of the error; the count is
    0 unless the file loaded.
    """
    status = F.col("status")
    notes = (
        F.when(status == SKIPPED, F.lit(NO_ROUTE_NOTE))
        .when(
            status == SUCCESS,
            F.format_string(
                "raw file count: %d, clean file count: %d",
                F.coalesce(F.col("raw_count"), F.lit(0)),
                F.coalesce(F.col("clean_count"), F.lit(0)),
            ),
        )
        .otherwise(F.substring(F.coalesce(F.col("error"), F.lit("")), 1, NOTE_LIMIT))
    )
    return outcomes.select(
        F.col("file_name"),
        F.lit(run_date).cast("date").alias("processed_date"),
        F.lit(load_mode).alias("load_mode"),
        status.alias("status"),
        F.lit(RAW_LAYER).alias("layer"),
        F.when(status == SUCCESS, F.coalesce(F.col("raw_count"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("raw_count"),
        notes.alias("notes"),
    )


def upsert_ledger(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = LEDGER_KEYS
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``: matches replaced whole, new keys inserted.

    Expressed as ``target ANTI JOIN source UNION source``; an equality join never
    matches a NULL key part, so such rows are kept on both sides. ``source`` must
    be unique on ``keys``. Applying the same source twice gives the same result.
    """
    cond = [target[k] == source[k] for k in keys]
    kept = target.join(source, cond, "left_anti")
    return conform(kept).unionByName(conform(source))


class LedgerStore:
    """Versioned ledger folder; ``seed`` is the ledger to start from when no version exists."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def _numbers(self) -> list[int]:
        """Numbers of all version folders, those of interrupted commits included."""
        names = fs.list_names(self.spark, self.root)
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def current_version(self) -> int:
        """The latest complete version, or 0. Older ones are not looked at."""
        complete = (n for n in reversed(self._numbers()) if fs.exists(self.spark, f"{self.root}/v{n:06d}/_SUCCESS"))
        return next(complete, 0)

    def read(self) -> DataFrame:
        version = self.current_version()
        if version:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/v{version:06d}")
        if self.seed is not None:
            return conform(self.seed)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def commit(self, ledger: DataFrame) -> int:
        """Write ``ledger`` whole as the next version; returns the new version number.

        A folder that an interrupted commit left behind keeps its number and is never read.
        """
        version = max(self._numbers(), default=0) + 1
        # Rebalanced, or every commit would add files to those of the version before.
        conform(ledger).hint("rebalance").write.mode("errorifexists").parquet(f"{self.root}/v{version:06d}")
        return version

    def upsert(self, entries: DataFrame) -> int:
        return self.commit(upsert_ledger(self.read(), entries))
