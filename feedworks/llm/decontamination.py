"""Find benchmark passages in training documents.

An item is contained in a document where one of its windows of consecutive words
occurs. The windows and the documents are joined on one necessary part, the shingle
of the window that is rarest in the corpus: a document without that shingle can't hold
the window. Where the shingle occurs, the window's place in the document is known, so
the bounds of the text are checked first and then the words around the shingle.

Both sides of the join are tables, so the benchmark may be of any size. Only a filter of
fixed size goes to all tasks. It leaves out the places of the documents that no window
can match, so that whole texts are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedworks.llm.common import read_table, slices_by_size, stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20
#: The shingle filter has two to this power of bits, 4 MB.
FILTER_BITS = 25
#: Bits of the filter that Spark gathers in one row.
_PAGE_BITS = 1 << 15
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64)) for i in range(SHINGLE_WORDS)]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def shingle_keys(found: list[bytes], size: int) -> np.ndarray:
    """A 64-bit key for each run of ``size`` words. Equal runs have equal keys; the words are compared later."""
    codes = np.fromiter(map(zlib.crc32, found), np.uint64, len(found))
    count = max(0, len(found) - size + 1)
    return sum((codes[i : i + count] * _FACTORS[i] for i in range(size)), np.zeros(count, np.uint64))


class ShingleFilter:
    """Tells which shingles may be wanted. It may let others through but never holds a wanted one back."""

    def __init__(self, shingles: DataFrame):
        slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
        page = F.floor(slot / _PAGE_BITS).cast("int").alias("page")
        pages = shingles.groupBy("size", page).agg(F.bitmap_construct_agg(slot % _PAGE_BITS).alias("bits"))
        self.bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        self.sizes: list[int] = []
        for r in pages.collect():  # a row per page and shingle length at most
            at = r["page"] * _PAGE_BITS // 8
            self.bits[at : at + _PAGE_BITS // 8] |= np.frombuffer(r["bits"], np.uint8)
            self.sizes = sorted({*self.sizes, r["size"]})

    def __call__(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places and keys of the shingles of ``found`` that pass."""
        places, passed = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for size in self.sizes:
            keys = shingle_keys(found, size)
            slot = keys >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero(self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
            places.append(at)
            passed.append(keys[at])
        return np.concatenate(places), np.concatenate(passed).view(np.int64)


def _item_shingles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row, text in zip(frame["item_row"], frame["text"]):
            found = split_words(text)
            size = min(SHINGLE_WORDS, len(found))
            if size:
                keys = shingle_keys(found, size).view(np.int64)
                yield pd.DataFrame({"item_row": row, "place": np.arange(len(keys)), "size": size, "key": keys})


_WINDOWS = pa.schema(
    {
        "item": pa.string(), "key": pa.int64(), "size": pa.int32(), "offset": pa.int32(), "length": pa.int32(),
        "before": pa.string(), "after": pa.string(),
    }
)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that may occur, each with its rarest shingle and the words before and from there."""
    for batch in batches:
        for item, text, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
            found = split_words(text)
            length = min(WINDOW_WORDS, len(found))
            size = min(SHINGLE_WORDS, length)
            keys = shingle_keys(found, size).view(np.int64)
            uses = np.zeros(len(keys), np.int64)
            uses[places] = counts
            # Among equally rare shingles the key decides, so that neighbouring windows mostly choose the same one.
            rank = np.empty(len(keys), np.int64)
            rank[np.lexsort((keys, uses))] = np.arange(len(keys))
            offsets = np.lib.stride_tricks.sliding_window_view(rank, length - size + 1).argmin(axis=1)
            starts = np.flatnonzero(uses[offsets + np.arange(len(offsets))])
            offsets = offsets[starts]
            spelled = [w.decode() + " " for w in found]
            count = len(starts)
            yield pa.RecordBatch.from_pydict(
                {
                    "item": [item] * count, "key": keys[starts + offsets], "size": [size] * count, "offset": offsets, "length": [length] * count,
                    "before": [" " + "".join(spelled[s : s + o]) for s, o in zip(starts, offsets)],
                    "after": ["".join(spelled[s + o : s + length]) for s, o in zip(starts, offsets)],
                },
                _WINDOWS,
            )


def _shingle_uses(texts: DataFrame, wanted: Broadcast) -> DataFrame:
    """``key, uses``: how often each wanted shingle occurs in ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "_text"):
                passed = [wanted.value(split_words(t))[1] for t in part.column("_text").to_pylist()]
                keys, uses = np.unique(np.concatenate(passed), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses)], ["key", "uses"])

    return texts.mapInArrow(count, "key long, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))


def _benchmark_windows(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The windows of all items under their rarest shingles, without those that can't occur in ``texts``."""
    items = stored(benchmark.withColumn("item_row", F.monotonically_increasing_id()), "benchmark-items")
    shingles = stored(
        items.select("item_row", "text").mapInPandas(_item_shingles, "item_row long, place int, size int, key long"), "benchmark-shingles"
    )
    wanted = items.sparkSession.sparkContext.broadcast(ShingleFilter(shingles))
    rated = shingles.join(_shingle_uses(texts, wanted), "key").groupBy("item_row").agg(F.collect_list(F.struct("place", "uses")).alias("used"))
    rated = rated.select("item_row", F.col("used.place").alias("places"), F.col("used.uses").alias("counts"))
    windows = items.join(rated, "item_row").select("item", "text", "places", "counts").mapInArrow(
        _item_windows, "item string, key long, size int, offset int, length int, before string, after string"
    )
    return stored(windows, "benchmark-windows")


def _places(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """A row per document, and one with the words around each place where a wanted shingle may stand."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "_text"):
                rows: list[tuple] = []
                for i, text in enumerate(part.column("_text").to_pylist()):
                    found = split_words(text)
                    rows.append((i, len(found), None, None, None, None))
                    for at, key in zip(*(a.tolist() for a in wanted.value(found))):
                        before, after = found[max(0, at - WINDOW_WORDS) : at], found[at : at + WINDOW_WORDS]
                        near = [b"".join(w + b" " for w in side).decode() for side in (before, after)]
                        rows.append((i, len(found), at, key, " " + near[0], near[1]))
                index, *columns = zip(*rows)
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                own = [part.column(c).take(pa.array(index)) for c in ("_id", "_row")]
                arrays = own + [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, ["_id", "_row", "n_words", "place", "key", "near_before", "near_after"])

    id_type = docs.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, _row long, n_words long, place long, key long, near_before string, near_after string"
    return docs.mapInArrow(look, schema)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: what of it occurs in ``benchmark``.

    ``n_words`` and ``n_hit`` count its words and those inside a benchmark window,
    ``n_items`` and ``items_sha256`` tell the items found, and ``contaminated`` is true
    if at least one word in ``HIT_SHARE`` is hit. Null texts have no words. Items
    without an id mark words but aren't listed; items that share an id count once.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    windows = _benchmark_windows(texts.select("_text"), items)
    wanted = context.broadcast(ShingleFilter(windows))
    places = stored(_places(texts.withColumn("_row", F.monotonically_increasing_id()), wanted), "shingle-places")

    start = F.col("place") - F.col("offset")
    stop = start + F.col("length")
    fits = (start >= 0) & (stop <= F.col("n_words"))
    same = F.col("near_before").endswith(F.col("before")) & F.col("near_after").startswith(F.col("after"))
    window = F.concat("before", "after").alias("window")
    probes = windows.select("key", "offset", "length", "before", "after").distinct()
    matches = stored(
        places.where("place IS NOT NULL").join(probes, "key").where(fits & same)
        .select("_row", start.alias("start"), stop.alias("stop"), window),
        "benchmark-matches",
    )
    # Windows overlap, so each one adds only the words beyond the furthest end before it.
    earlier = F.max("stop").over(W.partitionBy("_row").orderBy("start", "stop").rowsBetween(W.unboundedPreceding, -1))
    added = F.col("stop") - F.greatest("start", F.coalesce(earlier, F.lit(0)))
    hits = (
        matches.select("_row", "start", "stop").distinct().withColumn("added", F.greatest(added, F.lit(0)))
        .groupBy("_row").agg(F.sum("added").alias("n_hit"))
    )
    owners = windows.where("item IS NOT NULL").select(window, "item").distinct()
    names = matches.select("_row", "window").distinct().join(owners, "window").groupBy("_row").agg(F.collect_set("item").alias("items"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return places.where("place IS NULL").join(hits, "_row", "left").join(names, "_row", "left").select(
        F.col("_id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(listed), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
