"""Build the trie of conversation prefixes, to see how much work shared beginnings save.

A node stands for a distinct sequence of first turns. Its subtree is a stretch of the
trie's Euler tour, which enters and leaves every node once. The tour is built as a linked
list of arcs and ranked. Sums over a subtree are then differences of prefix sums at its two
arcs, however deep or wide the trie is.

Turns are hashed where they stand. A long conversation is spread over many tasks by turn,
each of which hashes its own stretch. What comes before a stretch is added afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedworks.llm.common import stored
from feedworks.llm.list_ranking import SHORT, list_places

#: Two odd factors, whose powers tell the positions of turns apart.
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
#: Children of a node are strung together in so many groups at most, as one node may have most of them.
SIBLING_GROUPS = 1 << 12
#: Arcs whose values are summed in one go.
ARCS = 1 << 16
#: Ids of conversations that are joined into one text before they are hashed.
ENDS = 1 << 12
_TURNS = "conv_id long, position long, size long, hash1 long, hash2 long, before1 long, before2 long"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` have a row per distinct prefix, ``ends`` the node at which each conversation ends.

    ``nodes``: ``node, conv_id`` (the smallest that begins so), ``depth, parent, parent_conv_id, size``
    (bytes of its last turn), ``n_convs, n_children, n_leaves, saved_tokens``. ``ends``: ``conv_id, node``.
    """

    nodes: DataFrame
    ends: DataFrame


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    result = np.full(count + 1, factor)
    result[0] = 1
    return np.multiply.accumulate(result)


def _hash_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and hash the turns of each conversation, as if none came before this task's rows."""
    block = TaskContext.get().partitionId()
    last, position, sums = None, 0, [np.uint64(0), np.uint64(0)]
    for frame in frames:
        ids = frame["conv_id"].to_numpy()
        first = np.append(ids[0] != last if last is not None else True, ids[1:] != ids[:-1]) if len(ids) else np.empty(0, bool)
        if not len(ids):
            continue
        group = np.cumsum(first)
        begin = np.flatnonzero(first)
        # Group 0 goes on with the conversation of the frame before.
        start = np.concatenate([[-position], begin])[group]
        place = np.arange(len(ids)) - start + 1
        out = {"conv_id": ids, "position": place, "size": frame["size"].to_numpy()}
        for i, factor in enumerate(FACTORS):
            terms = frame[f"hash{i + 1}"].to_numpy().view(np.uint64) * _powers(factor, int(place.max()))[place]
            total = np.cumsum(terms)
            base = np.concatenate([[np.uint64(0) - sums[i]], (total - terms)[begin]])[group]
            out[f"hash{i + 1}"] = (total - base).view(np.int64)
            out[f"before{i + 1}"] = (total - base - terms).view(np.int64)
            sums[i] = np.uint64((total - base)[-1])
        last, position = ids[-1], int(place[-1])
        yield pd.DataFrame(out).assign(block=block)


def _carried(blocks: list) -> dict[int, tuple]:
    """For each stretch that begins within a conversation: its id, and length and hashes of what came before."""
    carried, before = {}, None
    for row in sorted(blocks):
        last = row["last"]
        state = (last["conv_id"], last["position"], last["hash1"] % (1 << 64), last["hash2"] % (1 << 64))
        if before is not None and row["first"] == before[0]:
            carried[row["block"]] = before
            if last["conv_id"] == before[0]:
                hashes = [(b + h * pow(int(f), before[1], 1 << 64)) % (1 << 64) for b, h, f in zip(before[2:], state[2:], FACTORS)]
                state = (before[0], before[1] + last["position"], *hashes)
        before = state
    return carried


def hashed_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its position in its conversation and hashes of all turns up to it and before it.

    Turns are in the order of ``turn``, missing ones first, then of role and text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"), F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(F.lit(1), role, text).alias("hash1"), F.xxhash64(F.lit(2), role, text).alias("hash2"),
    )
    order = ["conv_id", "turn", "role", "begin", "hash1"]
    local = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "size", "hash1", "hash2")
        .mapInPandas(_hash_stretches, f"{_TURNS}, block int"),
        "hashed-turns",
    )
    # One row per task that hashed turns.
    blocks = local.groupBy("block").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position", "hash1", "hash2")).alias("last")
    )
    carried = _carried(blocks.collect())
    if not carried:
        return local.drop("block")

    def continued(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in carried.keys() & set(frame["block"].tolist()):
                conv_id, length, *hashes = carried[block]
                rows = ((frame["block"] == block) & (frame["conv_id"] == conv_id)).to_numpy()
                if rows.any():
                    for i, factor in enumerate(FACTORS):
                        power, base = np.uint64(pow(int(factor), length, 1 << 64)), np.uint64(hashes[i])
                        for name in (f"hash{i + 1}", f"before{i + 1}"):
                            values = frame[name].to_numpy().copy().view(np.uint64)
                            values[rows] = values[rows] * power + base
                            frame[name] = values.view(np.int64)
                    frame.loc[rows, "position"] += length
            yield frame.drop(columns="block")

    return local.mapInPandas(continued, _TURNS)


def _tour(nodes: DataFrame) -> DataFrame:
    """``id, next`` for the arcs of the Euler tour: ``2 * node`` enters a node and ``2 * node + 1`` leaves it."""
    group = F.pmod(F.xxhash64("node"), F.least(F.lit(SIBLING_GROUPS), 1 + F.col("siblings").cast("long") / ARCS).cast("long"))
    kids = nodes.where("parent is not null").select("node", "parent", group.alias("group"))
    within = W.partitionBy("parent", "group").orderBy("node")
    kids = kids.select("*", F.lead("node").over(within).alias("sibling"))
    heads = kids.groupBy("parent", "group").agg(F.min("node").alias("head"))
    chain = stored(heads.select("*", F.lead("head").over(W.partitionBy("parent").orderBy("group")).alias("next_head"),
                                F.row_number().over(W.partitionBy("parent").orderBy("group")).alias("nth")), "sibling-groups")
    leave = kids.join(chain.select("parent", "group", "next_head"), ["parent", "group"]).select(
        (2 * F.col("node") + 1).alias("id"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("next_head"), 2 * F.col("parent") + 1).alias("next"),
    )
    down = chain.where("nth = 1").select((2 * F.col("parent")).alias("id"), (2 * F.col("head")).alias("next"))
    leaves = nodes.where("n_children = 0").select((2 * F.col("node")).alias("id"), (2 * F.col("node") + 1).alias("next"))
    root = nodes.where("parent is null").select((2 * F.col("node") + 1).alias("id"), F.lit(None).cast("long").alias("next"))
    return leave.unionByName(down).unionByName(leaves).unionByName(root)


def _subtree_sums(nodes: DataFrame, short: int) -> DataFrame:
    """``node, n_leaves, saved_tokens``, from prefix sums over the ranked tour."""
    values = nodes.select(
        F.col("node"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    )
    places = list_places(_tour(nodes), short)
    arcs = places.select(F.shiftright("id", 1).alias("node"), (F.col("id") % 2 == 1).alias("leaves"), "place")
    arcs = stored(
        arcs.join(values, "node").select(
            "node", "leaves", "place", F.expr(f"place div {ARCS}").alias("block"),
            F.when(F.col("leaves"), 0).otherwise(F.col("leaf")).alias("leaf"), F.when(F.col("leaves"), 0).otherwise(F.col("saved")).alias("saved"),
        ),
        "arcs",
    )
    # One row per block of arcs.
    earlier = W.orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = arcs.groupBy("block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).select(
        "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in ("leaf", "saved")]
    )
    within = W.partitionBy("block").orderBy("place")
    sums = arcs.select("*", *[F.sum(c).over(within).alias(f"sum_{c}") for c in ("leaf", "saved")]).join(blocks, "block")

    def inside(name: str) -> Column:
        total = F.col(f"earlier_{name}") + F.col(f"sum_{name}")
        return F.sum(F.when(F.col("leaves"), total).otherwise(F.col(name) - total))

    return sums.groupBy("node").agg(inside("leaf").alias("n_leaves"), inside("saved").alias("saved_tokens"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> PrefixTrie:
    """The trie of ``turns(conv_id, turn, role, text)``, with integer ids.

    A null role or text is an empty one. ``conversations(conv_id)`` names further conversations,
    which have no turns and end at the root. The trie of nothing is a root without conversations.
    """
    rows = stored(hashed_turns(turns), "conversation-prefixes")
    known = rows.where("position = 1").select("conv_id")
    everyone = (known if conversations is None else known.unionByName(conversations.select("conv_id"))).distinct()
    prefix = ["position", "hash1", "hash2"]
    made = rows.groupBy(*prefix).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size"),
        F.min("before1").alias("before1"), F.min("before2").alias("before2"),
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        *[zero.alias(c) for c in prefix], "conv_id", "n_convs", zero.alias("size"), none.alias("before1"), none.alias("before2")
    )
    # Numbers hold because they are read from the stored table.
    nodes = stored(made.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = nodes.select(
        (F.col("position") + 1).alias("position"), F.col("hash1").alias("before1"), F.col("hash2").alias("before2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    counts = nodes.where("position > 0").groupBy("position", "before1", "before2").agg(F.count("*").alias("siblings"))
    parents = parents.join(counts, ["position", "before1", "before2"])
    linked = nodes.join(parents, ["position", "before1", "before2"], "left")
    children = parents.select(F.col("parent").alias("node"), F.col("siblings").alias("n_children"))
    linked = stored(
        linked.join(children, "node", "left").select(
            "node", "conv_id", F.col("position").alias("depth"), "hash1", "hash2", "parent", "parent_conv_id", "size", "n_convs", "siblings",
            F.coalesce("n_children", zero).alias("n_children"),
        ),
        "linked-nodes",
    )
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*prefix)).alias("last")).select("conv_id", "last.*")
    at_root = everyone.join(last, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in prefix])
    ends = last.unionByName(at_root).join(
        linked.select("node", F.col("depth").alias("position"), "hash1", "hash2"), prefix
    ).select("conv_id", "node")
    whole = linked.drop("hash1", "hash2", "siblings").join(_subtree_sums(linked, short), "node")
    return PrefixTrie(whole, ends)


def _hash_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the texts of each node in a row; they come sorted and only one is held at a time."""
    node, digest = None, None
    for frame in frames:
        done = []
        for n, text in zip(frame["node"].tolist(), frame["text"]):
            if n != node:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pd.DataFrame(done, columns=["node", "sha256"])
    if digest is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "sha256"])


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``node, sha256`` of the ascending, comma-joined ids of the conversations that end at each node."""
    texts = ends.groupBy("node", F.expr(f"conv_id div {ENDS}").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text")  # bounded by ENDS
    )
    return texts.repartition("node").sortWithinPartitions("node", "part").mapInPandas(_hash_texts, "node long, sha256 string")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct prefix with its place in the trie, what it saves, and a check-sum of who ends there."""
    trie = build_trie(turns, conversations)
    nobody = hashlib.sha256(b"").hexdigest()
    return trie.nodes.join(hashed_ends(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.lit(nobody)).alias("ends_sha256"),
    )
