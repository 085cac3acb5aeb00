"""Remove lines that many sites share.

How far a line has spread is the number of distinct sites that have it. A
HyperLogLog sketch per line gives that number within known bounds and merges before
the shuffle, so a line that every page carries is no burden. Only lines whose
estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import read_table, row_key, stored

#: A line on this many sites is boilerplate.
MIN_SITES = 5
SKETCH_BITS = 10
#: Estimates this far from the threshold, as a share of it, are trusted: over five standard errors.
MARGIN = 0.2


def _line(text: F.Column) -> F.Column:
    """What makes two lines the same: their characters without white space at the ends."""
    return F.btrim(text, F.lit(" \t\r\x0b\x0c"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` hashes of ``lines(line, site)`` that at least ``min_sites`` sites have."""
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    likely = stored(sketched.where(F.col("sites") >= min_sites * (1 - MARGIN)), "likely-boilerplate")
    near = likely.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    # Distinct pairs first: a line's rows are then no more than its sites, which are few here.
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
    sure = likely.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    return sure.unionByName(exact.where(F.col("sites") >= min_sites).select("line"))


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """``id_col, n_lines, n_removed, text`` for each row, ``text`` without boilerplate lines.

    Empty lines are never boilerplate. Documents without a site count as one site. A
    null text stays null and has no lines.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    lines = (
        texts.select("key", F.xxhash64("site").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .select("key", "site", _line(F.col("line")).alias("line"))
        .where("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )
    common = stored(widespread_lines(lines.select("line", "site"), min_sites), "boilerplate-lines")
    per_text = stored(lines.join(common, "line").groupBy("key").agg(F.collect_set("line").alias("common")), "boilerplate-by-text")
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", F.xxhash64(_line(x))), F.lit(False)))
    return (
        # Whatever their number, the lines to remove grow with the corpus, so they are never broadcast.
        texts.join(per_text.hint("merge"), "key", "left")
        .select("id", "text", "common", F.split("text", "\n").alias("lines"))
        .select("id", "text", "lines", F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept).alias("kept"))
        .select(
            F.col("id").alias(id_col),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
            F.array_join("kept", "\n").alias("text"),
        )
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))
