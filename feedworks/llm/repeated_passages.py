"""Remove passages that occur more than once anywhere in the corpus.

A window of consecutive words is removed wherever its word sequence also starts at
another place. Comparing all windows would shuffle one hash per word, so documents
are first recompressed: in each round, runs of a symbol and then pairs of symbols
get new names. Names are hashes of what they stand for, and whether two neighbours
pair up depends on their names alone, so equal passages get equal symbols all over
the corpus, except near their edges. For each symbol the stretch of words is known
that its making depended on; it is the same in every copy of that stretch.

A window is represented by the smallest run of three neighbouring symbols made within it, or
of as many as it has. Only these runs are counted first. Windows whose run occurs once are
unique; the others, and the few without any symbol, are compared by two hashes of all their
words, 96 bits together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import read_table, row_key, stored

WINDOW_WORDS = 35
ROUNDS = 2
#: Neighbouring symbols that stand for a window. They cover most of it, so few unique windows are taken further.
JOINED = 3
#: Distinct odd numbers for mixing hashes.
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_ROWS = {"hash": "long", "check": "int", "key": "long", "place": "long", "copies": "byte"}


def mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of two hashes, in that order."""
    x = (a ^ (a >> np.uint64(32))) * _MIX_A + b
    x = (x ^ (x >> np.uint64(29))) * _MIX_B
    return x ^ (x >> np.uint64(32))


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, put together from runs of powers of two."""
    count, done, power, run, result = len(words) - size + 1, 0, 1, words, None
    while power <= size:
        if size & power:
            part = run[done : done + count]
            result = part if result is None else mixed(result, part)
            done += power
        run, power = mixed(run[:-power], run[power:]), 2 * power
    return result


def recompress(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, and the words ``[low, high)`` that each one depends on.

    Whatever depends on an end of the text gets a bound outside it.
    """
    n = len(words)
    names, low, high = words, np.arange(n), np.arange(n) + 1
    for number in range(rounds):
        # A run ends where another symbol stands, so it depends on both neighbours.
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        length = np.diff(np.append(first, len(names)))
        low = np.concatenate([[-1], low])[first]
        high = np.append(high, n + 1)[first + length]
        names = np.where(length > 1, mixed(names[first], length.astype(np.uint64)), names[first])
        # A left symbol pairs up with a right one that follows it.
        right = (mixed(names, np.uint64(number)) >> np.uint64(63)).astype(bool)
        after, before = np.append(right[1:], False), np.concatenate([[True], right[:-1]])
        pair, second = ~right & after, right & ~before
        next_high, last_low = np.append(high[1:], n + 1), np.concatenate([[-1], low[:-1]])
        named = np.where(pair, mixed(names, np.append(names[1:], np.uint64(0))), names)
        low, high = np.where(right, last_low, low), np.where(right, high, next_high)
        names, low, high = named[~second], low[~second], high[~second]
    return names, np.minimum.accumulate(low[::-1])[::-1], np.maximum.accumulate(high)


def _smallest(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The place of the smallest value in each stretch ``[start, stop)``, none of them empty."""
    best, result, span = np.arange(len(values)), np.full(len(start), -1), 1
    while (some := stop - start >= span).any():
        # ``best`` covers ``span`` values from each place; two such stretches cover any one of up to twice that.
        fits = some & (stop - start < 2 * span)
        a, b = best[start[fits]], best[stop[fits] - span]
        result[fits] = np.where(values[b] < values[a], b, a)
        a, b = best[:-span], best[span:]
        best, span = np.where(values[b] < values[a], b, a), 2 * span
    return result


def representatives(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all runs of up to ``JOINED`` symbols of a text, and for each window the place of its own, or -1."""
    names, low, high = recompress(words)
    at = np.arange(len(words) - size + 1)
    start, stop = np.searchsorted(low, at), np.searchsorted(high, at + size, side="right")
    inside = np.clip(stop - start, 0, JOINED)
    result, runs, before, joined = np.full(len(at), -1), [], 0, names
    for count in range(1, JOINED + 1):
        some = np.flatnonzero(inside == count)
        result[some] = before + _smallest(joined, start[some], stop[some] - count + 1)
        runs.append(joined)
        before += len(joined)
        joined = mixed(joined[:-1], names[count:])
    return np.concatenate(runs), result


def _batch_rows(hashes: list[np.ndarray], checks: list[np.ndarray], keys: list[int], places: list[np.ndarray]) -> pd.DataFrame:
    """Rows for counting ``hashes`` over the whole corpus.

    Of the copies within a batch only one takes part under its hash, as two. The others
    are known to be repeated. They go on as stretches of places, each with a hash of its own,
    so no hash has more rows than there are batches. A place is its first number
    times two to the 32, plus the length of the stretch.
    """
    if not sum(map(len, places)):
        return pd.DataFrame({name: [] for name in _ROWS})
    value, check, at = np.concatenate(hashes), np.concatenate(checks), np.concatenate(places)
    text = np.repeat(np.arange(len(places)), [len(p) for p in places])
    key = np.array(keys, np.int64)[text]
    order = np.argsort(value, kind="stable")
    same = (value[order[1:]] == value[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
    first = np.flatnonzero(np.append(True, ~same))
    count = np.diff(np.append(first, len(order)))
    # Back in the order of the texts, in which rows take less room when they are shuffled.
    back = np.argsort(order[first])
    chosen, count = order[first][back], count[back]
    extra = np.ones(len(value), bool)
    extra[chosen] = False
    begin = extra & ~np.append(False, extra[:-1] & (np.diff(at) == 1) & (np.diff(text) == 0))
    length = np.bincount(np.cumsum(begin)[extra], minlength=1)[1:]
    begin = np.flatnonzero(begin)
    own = mixed(mixed(value[begin], key[begin].view(np.uint64)), at[begin].astype(np.uint64))
    rows = np.concatenate([chosen, begin])
    return pd.DataFrame(
        {
            "hash": np.concatenate([value[chosen], own]).view(np.int64), "check": check[rows], "key": key[rows],
            "place": (at[rows].astype(np.int64) << 32) + np.concatenate([np.ones(len(chosen), np.int64), length]),
            "copies": np.concatenate([np.minimum(count, 2), np.full(len(begin), 2)]).astype(np.int8),
        }
    )


def _stretches(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First numbers and lengths of places."""
    return found >> 32, found & ((1 << 32) - 1)


def _repeated(rows: DataFrame, purpose: str) -> DataFrame:
    """``key, found``: the places of each text whose hashes occur elsewhere, too."""
    everywhere = F.sum("copies").over(W.partitionBy("hash", "check"))
    return stored(
        rows.withColumn("total", everywhere).where("total > 1").groupBy("key").agg(F.collect_list("place").alias("found")), purpose
    )


def _scan(texts: DataFrame, look: Callable, size: int) -> DataFrame:
    """Apply ``look(word hashes, found)``, which returns two hashes for each place, to all texts of a window or more."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, checks, keys, places = [], [], [], []
            for key, text, found in zip(frame["key"], frame["text"], frame["found"]):
                split = (text or "").encode().split()
                if len(split) >= size:
                    values, more, at = look(word_hashes(split), found)
                    hashes.append(values), checks.append(more), keys.append(key), places.append(at)
            yield _batch_rows(hashes, checks, keys, places)

    return texts.mapInPandas(batches, ", ".join(f"{name} {kind}" for name, kind in _ROWS.items()))


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_words, n_removed, text`` for each row, ``text`` being the words left, joined by spaces.

    All copies of a repeated passage go, the first one included. Texts shorter than a
    window stay whole; a null text counts as empty. Rows with equal id and text are
    copies of each other like any other two.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    size = window_words

    def symbols(words: np.ndarray, _: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, chosen = representatives(words, size)
        used = np.unique(chosen[chosen >= 0])
        return names[used], np.zeros(len(used), np.int32), used

    def windows(words: np.ndarray, found: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, chosen = representatives(words, size)
        shared = np.zeros(len(names) + 1, bool)
        shared[-1] = True  # where a window without a symbol points to
        if found is not None:
            first, length = _stretches(found)
            shared[np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())] = True
        at = np.flatnonzero(shared[chosen])
        if not len(at):
            return np.empty(0, np.uint64), np.empty(0, np.int32), at
        second = window_hashes(mixed(words, _MIX_A), size)[at] >> np.uint64(32)
        return window_hashes(words, size)[at], second.astype(np.uint32).view(np.int32), at

    none = F.lit(None).cast("array<long>").alias("found")
    shared = _repeated(_scan(texts.select("key", "text", none), symbols, size), "shared-symbols")
    repeated = _repeated(_scan(texts.join(shared, "key", "left").select("key", "text", "found"), windows, size), "repeated-windows")

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(frame["text"], frame["found"]):
                split = (text or "").encode().split()
                n_words.append(len(split))
                if found is not None:
                    first, length = _stretches(found)
                    bins = len(split) + 1
                    edges = np.bincount(first, minlength=bins) - np.bincount(first + length + size - 1, minlength=bins)
                    split = [split[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(split))
                kept.append(b" ".join(split).decode())
            yield pd.DataFrame({"id": frame["id"], "n_words": n_words, "n_removed": n_removed, "text": kept})

    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
         T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())]
    )
    return texts.join(repeated, "key", "left").select("id", "text", "found").mapInPandas(remove, schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated passages, and a check-sum of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
