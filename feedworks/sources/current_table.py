"""Keyed tables of current state, kept up to date by merging batches of files.

A table has one row per key with its latest report, and how many rows each file had for
it. So it knows which files it holds: loading the same files again, after a crash or by
mistake, changes nothing. Keys are spread over buckets, and a batch only reads and
rewrites the buckets of its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.current_state import merge_reports, reports_by_key
from feedworks.sources import fs
from feedworks.sources.silver import written


@dataclass(frozen=True)
class CurrentTable:
    """Current rows per ``keys`` under ``path``; ``order`` says which report is the latest."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[Column]
    columns: Sequence[str]
    #: So many folders hold the keys. It has to stay the same for a table.
    buckets: int = 32

    def apply(self, rows: DataFrame) -> None:
        """Merge the rows of one or more files. Rows without a key are left out."""
        keyed = rows.dropna(subset=list(self.keys))
        batch = reports_by_key(keyed, self.keys, self.order, self.columns)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        if any(name.startswith("bucket=") for name in fs.list_names(self.spark, self.path)):
            # Stored first: it is needed twice, and the table is not read while it is overwritten.
            batch = written(batch.withColumn("bucket", bucket), "reports")
            touched = [r.bucket for r in batch.select("bucket").distinct().collect()]
            held = self.spark.read.schema(batch.schema).parquet(self.path).where(F.col("bucket").isin(touched))
            batch = written(merge_reports(held.drop("bucket"), batch.drop("bucket"), self.keys), "merged-reports")
        (
            batch.withColumn("bucket", bucket)
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """The current rows, with ``reports`` (rows of all files) and ``versions`` (files) per key."""
        rows = F.aggregate(F.map_values("files"), F.lit(0).cast("bigint"), lambda total, n: total + n)
        return self.spark.read.parquet(self.path).select(
            "latest.row.*", rows.alias("reports"), F.size("files").cast("bigint").alias("versions")
        )
