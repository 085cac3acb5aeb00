"""Landing-zone sources.

Two shapes of landing data are supported:

* a folder of raw CSV files (the production drop zone), listed with the
  ``binaryFile`` source without reading contents and read with the CSV source;
* a bronze folder of Parquet tables that already hold the landing rows, one
  table per feed (``land_<feed>``) tagged with ``source_file``, plus the file
  listing ``land_files`` and the ledger ``ingest_ledger``.

Both give a :class:`Landing`: the file listing plus one raw-row DataFrame per
feed. Everything downstream works on that, so the cleaners never care where
rows came from.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.functions.columns import url_decoded_name
from feedworks.operators.feeds import FEEDS, FeedSpec
from feedworks.operators.hygiene import SOURCE_FILE, quoted
from feedworks.sources import fs
from feedworks.sources.local import local_table

#: Column of texts that did not fit their column's type.
REJECTED = "rejected"

@dataclass(frozen=True)
class Landing:
    """A landing zone: its file listing and the raw rows of each feed."""

    files: DataFrame
    feeds: Mapping[str, DataFrame]
    # When set, reports read the silver tables written there instead of cleaning
    # the raw rows again (column and partition pruning then reach the scan).
    silver_root: str | None = None

    def rows(self, feed: str) -> DataFrame:
        return self.feeds[feed]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing_tables(
    spark: SparkSession,
    folder: str,
    silver_root: str | None = None,
    feeds: Mapping[str, FeedSpec] = FEEDS,
) -> Landing:
    """Open a bronze folder of landing tables (lazy; nothing is read yet).

    With ``silver_root``, silver rows are read from the tables written there.
    """
    return Landing(
        files=_table(spark, folder, "land_files"),
        feeds={name: _table(spark, folder, spec.table) for name, spec in feeds.items()},
        silver_root=silver_root,
    )


def ledger_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of earlier loads stored beside the landing tables."""
    return _table(spark, folder, "ingest_ledger")


def csv_listing(files: DataFrame) -> DataFrame:
    """Listing rows whose name ends in '.csv' (case-sensitive), columns unchanged."""
    return files.where(F.col("file_name").endswith(".csv")).select(
        "file_name", "path", "size_bytes", "modified_at"
    )


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the '.csv' files of a landing folder with size, time and header line.

    Uses the ``binaryFile`` source for the listing, so only file metadata is
    read; the header line comes from the first line of each file's first split.
    Not recursive and case-sensitive. Zero-byte files get a NULL header, and so do
    names starting with '_' or '.': Spark's file sources hide those, so they are
    listed through the file system. No feed has such names.
    """
    hidden = spark.createDataFrame(
        fs.matching_files(spark, landing_dir, "[_.]*.csv"), "file_name string, path string, size_bytes long, millis long"
    ).select("file_name", "path", "size_bytes", F.timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at"))
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .load(landing_dir)
        .select(
            url_decoded_name(F.element_at(F.split("path", "/"), -1)).alias("file_name"),
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )
    headers = (
        spark.read.option("pathGlobFilter", "*.csv")
        .text(landing_dir)
        .where(F.col("_metadata.file_block_start") == 0)
        .select(
            url_decoded_name(F.col("_metadata.file_name")).alias("file_name"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value"),
        )
        .groupBy("file_name")
        .agg(F.min_by("value", "pos").alias("header_line"))
    )
    return listing.unionByName(hidden).join(headers, "file_name", "left")


def _csv_reader(spark: SparkSession, multi_line: bool = False):
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
    )


def _with_source(df: DataFrame) -> DataFrame:
    return df.withColumn(SOURCE_FILE, url_decoded_name(F.col("_metadata.file_name")))


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, header_line`` of each file: the first line of its first split."""
    return (
        spark.read.text(list(paths))
        .where(F.col("_metadata.file_block_start") == 0)
        .select(
            url_decoded_name(F.col("_metadata.file_path")).alias("path"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value"),
        )
        .groupBy("path")
        .agg(F.min_by("value", "pos").alias("header_line"))
    )


#: A text that ends inside a quoted field. Nothing is tried twice, so long texts are no problem.
_OPEN_QUOTE = r"""^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)[,\r\n])*+"[^"]*+(?:""[^"]*+)*+$"""


def unclosed_files(spark: SparkSession, paths: Sequence[str], multi_line: bool = False) -> set[str]:
    """Names of the files with a quoted field that doesn't end in its line, or in its file with ``multi_line``."""
    if not paths:
        return set()
    torn = spark.read.text(list(paths), wholetext=multi_line).where(F.col("value").contains('"') & F.col("value").rlike(_OPEN_QUOTE))
    return {r.name for r in torn.select(url_decoded_name(F.col("_metadata.file_name")).alias("name")).distinct().collect()}


def checked_headers(spark: SparkSession, paths: Sequence[str], multi_line: bool = False) -> DataFrame:
    """``path, header_line, unclosed_quote, rows`` of each file that isn't empty, as above, in one scan of the lines.

    ``rows`` counts the lines after the header that aren't blank, which are the rows the CSV reader
    gives. It is null with ``multi_line``, where a row may have several lines.
    """
    lines = spark.read.text(list(paths)).select(
        url_decoded_name(F.col("_metadata.file_path")).alias("path"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("pos"),
        "value",
    )
    torn = F.col("value").contains('"') & F.col("value").rlike(_OPEN_QUOTE)
    filled = F.count_if(F.col("value").rlike(r"[^\x00-\x20]"))
    found = lines.groupBy("path").agg(
        F.min_by("value", "pos").alias("header_line"), F.bool_or(torn).alias("unclosed_quote"), (filled - 1).alias("rows")
    )
    if multi_line:
        name = F.element_at(F.split("path", "/"), -1)
        found = found.withColumn("unclosed_quote", name.isin(list(unclosed_files(spark, paths, multi_line))))
        found = found.withColumn("rows", F.lit(None).cast("bigint"))
    return found


_NUMERIC_RANK = {"int": 0, "bigint": 1, "double": 2}


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    ra, rb = _NUMERIC_RANK.get(a.simpleString()), _NUMERIC_RANK.get(b.simpleString())
    if ra is not None and rb is not None:
        return a if ra >= rb else b
    return T.StringType()


def read_raw_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    enforce: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV files, inferring types unless a schema is given.

    Each row keeps the base name of its file as ``source_file``. Strings are
    read verbatim: leading and trailing spaces are data here. With a schema,
    ``enforce`` applies it by position without checking header names. With
    ``multi_line`` quoted fields may hold line breaks, but files are not split.

    Without a schema, files are grouped by header line (only names and first
    lines reach the driver) and each group is read with its own inference, so
    files whose columns come in another order are still read by name. Groups
    are combined by column name; a column typed differently in two groups takes
    the wider numeric type, or string.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if schema is not None:
        return _with_source(_csv_reader(spark, multi_line).schema(schema).option("enforceSchema", enforce).csv(paths))
    groups: dict[str, list[str]] = {}
    for r in file_headers(spark, paths).collect():
        groups.setdefault(r.header_line or "", []).append(r.path)
    groups.pop("", None)
    if not groups:
        return spark.createDataFrame([], T.StructType([T.StructField(SOURCE_FILE, T.StringType())]))
    found = {h: _csv_reader(spark, multi_line).option("inferSchema", True).csv(group).schema for h, group in groups.items()}
    merged: dict[str, T.DataType] = {}
    for schema in found.values():
        for f in schema.fields:
            merged[f.name] = _wider(merged[f.name], f.dataType) if f.name in merged else f.dataType
    out = None
    for header, group in groups.items():
        # Read with the final types, so that text stays as delivered where another file made the column text.
        own = T.StructType([T.StructField(f.name, merged[f.name]) for f in found[header].fields])
        part = _with_source(_csv_reader(spark, multi_line).schema(own).option("enforceSchema", True).csv(group))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(*[quoted(n) for n in merged], SOURCE_FILE)


def header_names_of(header_line: str | None) -> list[str]:
    """Column names of a header line, without quotes and byte-order mark."""
    if not header_line:
        return []
    return next(csv.reader([header_line.removeprefix("\ufeff")]))


def _fitted(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``, or NULL; '4.0' is a whole number, only yyyy-MM-dd a date."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast(kind))
    if isinstance(kind, T.IntegralType):
        # The pattern is only tried on what isn't a plain number.
        return F.coalesce(text.try_cast(kind), F.regexp_replace(text, r"^\s*([+-]?\d+)\.0*\s*$", "$1").try_cast(kind))
    return text.try_cast(kind)


def read_feed_files(
    spark: SparkSession, files: Sequence[tuple[str, str]], spec: FeedSpec, multi_line: bool = False
) -> DataFrame:
    """Rows of one feed's CSV files, whatever the column order of each file's header.

    ``files`` holds (path, header_line) pairs. All files are read in one scan, and each
    file's header tells where its columns stand, so they are matched by name, not position.
    The result has the feed's declared columns in declared order (a column a
    header lacks is NULL), every other column as text, ``rejected`` and
    ``source_file``. Text that doesn't fit its column's type leaves NULL there and
    stands in ``rejected`` as ``column=text``; that is NULL where everything fits.
    """
    declared = {f.name: f.dataType for f in spec.schema.fields}
    layouts = {header: header_names_of(header) for header in dict.fromkeys(header for _, header in files)}
    extra = [n for n in dict.fromkeys(n for names in layouts.values() for n in names) if n not in declared and n != REJECTED]
    # One scan, except for files of the same name in several folders: a row only tells its file's name.
    scans: list[dict[str, tuple[str, list[str]]]] = []
    for path, header in files:
        if layouts[header]:
            name = path.rsplit("/", 1)[-1]
            scan = next((s for s in scans if name not in s), None)
            if scan is None:
                scans.append(scan := {})
            scan[name] = (path, layouts[header])
    out = None
    for scan in scans:
        width = max(len(names) for _, names in scan.values())
        fields = [f"_{i}" for i in range(width)]
        schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
        df = read_raw_csv(spark, [path for path, _ in scan.values()], schema=schema, enforce=True, multi_line=multi_line)
        columns = [*declared, *extra]
        places = local_table(
            spark,
            [(name, [names.index(c) if c in names else None for c in columns]) for name, (_, names) in scan.items()],
            f"{SOURCE_FILE} string, places array<int>",
        )
        # One small row per file. Without the hint all rows would be shuffled by file.
        placed = df.select(F.array(*fields).alias("texts"), SOURCE_FILE).join(F.broadcast(places), SOURCE_FILE)
        texts = {n: F.get("texts", F.get("places", F.lit(i))) for i, n in enumerate(columns)}
        # Columns of their own, or every text would be converted again to see whether it fitted.
        values = {n: f"value{i}" for i, (n, t) in enumerate(declared.items()) if not isinstance(t, T.StringType)}
        fitted = placed.select("*", *[_fitted(texts[n], declared[n]).alias(v) for n, v in values.items()])
        misfits = [
            F.when(F.col(v).isNull() & texts[n].isNotNull(), F.concat(F.lit(f"{n}="), texts[n])) for n, v in sorted(values.items())
        ]
        rejected = F.array_compact(F.array(*misfits)) if misfits else F.array().cast("array<string>")
        part = fitted.select(
            *[(F.col(values[n]) if n in values else texts[n]).alias(n) for n in columns],
            F.when(F.size(rejected) > 0, rejected).alias(REJECTED),
            SOURCE_FILE,
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        empty = T.StructType(
            [*spec.schema.fields, T.StructField(REJECTED, T.ArrayType(T.StringType())), T.StructField(SOURCE_FILE, T.StringType())]
        )
        out = spark.createDataFrame([], empty)
    return out


def landing_csv(
    spark: SparkSession, landing_dir: str, feeds: Mapping[str, FeedSpec] = FEEDS, multi_line: bool = False
) -> Landing:
    """Open a CSV landing folder as a :class:`Landing`.

    The listing (names, sizes, times and header lines) is the only thing brought
    to the driver; each feed's files are then read in one scan per distinct
    header with the feed's declared types. Files with an unclosed quote are marked
    in the listing, fail when loaded, and give no rows. With ``multi_line`` quoted
    fields may hold line breaks.
    """
    from feedworks.operators.feeds import route_feed

    files = list_landing_files(spark, landing_dir)
    routed = files.select("file_name", "path", "header_line", route_feed("file_name").alias("feed")).where(
        F.col("feed").isNotNull()
    )
    by_feed: dict[str, list[tuple[str, str]]] = {}
    found = routed.collect()
    unclosed = unclosed_files(spark, [r.path for r in found], multi_line)
    files = files.withColumn("unclosed_quote", F.col("file_name").isin(list(unclosed)))
    for r in found:
        if r.file_name not in unclosed:
            by_feed.setdefault(r.feed, []).append((r.path, r.header_line))
    rows = {name: read_feed_files(spark, by_feed.get(name, []), spec, multi_line) for name, spec in feeds.items()}
    return Landing(files=files, feeds=rows)
