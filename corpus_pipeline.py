"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and returns what it keeps with the columns of ``documents``; the last
one returns what it wrote. The mixed order is the order of the rows in the stored
files, where the last stage finds it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import decontamination, mixing, near_duplicates, quality, token_files
from feedworks.llm.common import arrow_batches, read_table, row_key, stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, equal only in rows with equal id and text."""
    return docs.withColumn("_key", row_key("doc_id", "text"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.assess_corpus(_keyed(docs), read_table(spark, folder, "labels"), key_col="_key")
    kept = stored(judged.where("kept").select("_key").distinct(), "good-documents")
    return _keyed(docs).join(kept, "_key", "left_semi").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    with arrow_batches(spark, 1000):  # executors hold little beside what earlier stages have left
        found = near_duplicates.near_duplicates(_keyed(docs), id_col="_key")
    first = stored(found.where(F.col("_key") == F.col("component_id")).groupBy("_key").count(), "first-documents")
    single = _keyed(docs).join(first.where("count = 1"), "_key", "left_semi")
    # Fully equal rows share a key, and one of them is enough. Only their texts have to be brought together.
    repeated = _keyed(docs).join(first.where("count > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents contaminated with benchmark passages."""
    found = decontamination.find_contamination(_keyed(docs), read_table(spark, folder, "benchmark"), id_col="_key")
    bad = stored(found.where("contaminated").select("_key").distinct(), "contaminated")
    return _keyed(docs).join(bad, "_key", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that follows the target weights of their sources."""
    return mixing.mix_sources(docs, position_col="_position").orderBy("_position").select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files in the order of their stored rows."""
    return token_files.token_digests(docs, order_by=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token files", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
