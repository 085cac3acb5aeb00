"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits, and
linked documents form components. The links come from a self-join of the binary
trie of fingerprints: pairs of nodes go down together, differing bits add up, and
a pair is dropped once it exceeds its budget. If two fingerprints differ in at
most ``d`` bits, one of their halves differs in at most ``d // 2``, so the join
runs over two tries, one starting with either half, with that smaller budget for
the first 32 levels. Pairs of nodes near the root are the groups that Spark deals
out; the rest of the way is numpy inside a task.

Each group returns links enough to connect what belongs together, at most one
per fingerprint, never all pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import read_table, stored
from feedworks.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints wanted in one node of the top of the trie.
NODE_SIZE = 8192
#: Node pairs or fingerprint pairs looked at in one numpy step; bounds a task's memory.
SLICE = 1 << 19


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of all word shingles; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(found) - shingle_words + 1].tolist()
    stops = (ends[shingle_words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, len(starts))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id_col`` and the fingerprint as a signed 64-bit number, for each row."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.fromiter((simhash(t, shingle_words) for t in frame["_text"]), np.uint64, len(frame))
            yield pd.DataFrame({"id": frame["_id"], "fp": values.view(np.int64)})

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInPandas(batches, schema)


def _labels(size: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest index reachable from each of ``size`` nodes over the given links."""
    labels = np.arange(size) if labels is None else labels
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped
    return labels


def trie_links(values: np.ndarray, split: int, first_bits: int, max_bits: int) -> np.ndarray:
    """Component labels over sorted distinct ``values`` from one pair of trie nodes.

    ``values[:split]`` lie below one node and ``values[split:]`` below the other, or
    all below the same if ``split`` is 0. ``first_bits`` is the budget of the first
    32 levels, ``max_bits`` that of all 64.
    """
    n = len(values)
    labels = np.arange(n)
    start = (0, n, 0, n) if split == 0 else (0, split, split, n)
    stack = [(63, np.array([start], dtype=np.int64))]
    while stack:
        bit, nodes = stack.pop()
        if not len(nodes):
            continue
        if len(nodes) > SLICE:
            half = len(nodes) // 2
            stack += [(bit, nodes[:half]), (bit, nodes[half:])]
            continue
        a0, a1, b0, b1 = nodes.T
        # Where few fingerprints are left below two nodes, those are compared outright.
        sizes = (a1 - a0) * (b1 - b0)
        small = (sizes <= 16) | (bit < 0)
        if small.any():
            near = nodes[small]
            for part in np.array_split(near, max(1, int(sizes[small].sum() // SLICE) + 1)):
                count = (part[:, 1] - part[:, 0]) * (part[:, 3] - part[:, 2])
                which = np.repeat(np.arange(len(part)), count)
                nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                width = (part[:, 3] - part[:, 2])[which]
                left, right = part[which, 0] + nth // width, part[which, 2] + nth % width
                linked = np.bitwise_count(values[left] ^ values[right]) <= max_bits
                labels = _labels(n, left[linked], right[linked], labels)
            nodes = nodes[~small]
            if not len(nodes):
                continue
            a0, a1, b0, b1 = nodes.T
        # Everything below a node agrees above this bit, so one search finds where the bit turns to 1.
        one, above = np.uint64(1 << bit), np.uint64((1 << 64) - (1 << bit))
        turn = lambda first: np.searchsorted(values, (values[first] & above) | one)
        a_mid, b_mid = np.clip(turn(a0), a0, a1), np.clip(turn(b0), b0, b1)
        crossed = np.stack([a_mid, a1, b0, b_mid], axis=1)[a0 != b0]
        below = np.concatenate(
            [np.stack([a0, a_mid, b0, b_mid], 1), np.stack([a_mid, a1, b_mid, b1], 1), np.stack([a0, a_mid, b_mid, b1], 1), crossed]
        )
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        differing = np.bitwise_count((values[below[:, 0]] ^ values[below[:, 2]]) >> np.uint64(bit))
        stack.append((bit - 1, below[differing <= (first_bits if bit >= 32 else max_bits)]))
    return labels


def _turned(value: F.Column) -> F.Column:
    """The number with its two halves swapped."""
    return F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``node, key`` rows that connect all fingerprints within ``max_bits`` of each other."""
    first_bits = max_bits // 2
    depth = min(16, max(0, math.ceil(math.log2(max(1, distinct.count()) / NODE_SIZE))))
    masks = [sum(1 << b for b in bits) for k in range(first_bits + 1) for bits in itertools.combinations(range(depth), k)]
    prefix = F.shiftrightunsigned("value", 64 - depth) if depth else F.lit(0).cast("long")
    placed = (
        distinct.select(F.explode(F.array(F.struct(F.lit(0).alias("turn"), F.col("fp").alias("value")), F.struct(F.lit(1).alias("turn"), _turned(F.col("fp")).alias("value")))).alias("p"))
        .select("p.*")
        .select("turn", "value", prefix.alias("prefix"), F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
        .select("turn", "mask", F.least("prefix", F.col("prefix").bitwiseXOR(F.col("mask"))).alias("node"), "value")
    )

    def connect(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(frame["value"].to_numpy().view(np.uint64))
        turn, mask = int(key[0]), int(key[1])
        split = 0
        if mask:
            split = int(np.searchsorted(values >> np.uint64(64 - depth), np.uint64(key[2]), side="right"))
            if split in (0, len(values)):
                return pd.DataFrame({"node": [], "key": []}, dtype=np.int64)
        labels = trie_links(values, split, first_bits, max_bits)
        if turn:
            values = (values << np.uint64(32)) | (values >> np.uint64(32))
        joined = np.flatnonzero(labels != np.arange(len(labels)))
        heads = np.unique(labels[joined])
        nodes = np.concatenate([joined, heads])
        return pd.DataFrame({"node": values[nodes].view(np.int64), "key": values[labels[nodes]].view(np.int64)})

    return placed.groupBy("turn", "mask", "node").applyInPandas(connect, "node long, key long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links. Null texts and
    texts without words share fingerprint zero, which links like any other. Rows
    without an id are linked, but never name a component unless none of it has one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    classes = stored(firsts.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp")), "fingerprint-classes")
    names = stored(classes.groupBy("component").agg(F.min("first").alias("component_id")), "component-names")
    by_print = stored(classes.join(names, "component").select("fp", "component_id"), "component-ids")
    return prints.join(by_print, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
