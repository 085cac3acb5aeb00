"""The trie of conversation prefixes against one held in memory, and list ranking."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from feedworks.llm.list_ranking import list_places
from feedworks.llm.prefix_trie import build_trie, conversation_prefixes, hashed_ends

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


@pytest.fixture()
def many_tasks(spark):
    """Tiny partitions, so that conversations begin in one task and go on in others."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_list_places(spark, many_tasks):
    order = random.Random(2).sample(range(0, 10**12, 7), 200)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    found = {r["id"]: r["place"] for r in list_places(links, short=60).collect()}
    assert found == {element: place for place, element in enumerate(order)}


def test_trie_of_made_up_conversations(spark, many_tasks):
    rng = random.Random(4)
    rows = []
    for conv in range(-3, 60):
        said = "ab" if conv % 7 else "a"
        rows += [(conv, t, rng.choice(["user", "user", None]), rng.choice(said) * 40, 0, "n") for t in range(rng.randint(1, 6))]
    rows += [(100, None, "user", "a", 0, "n"), (100, None, None, None, 0, "n"), (100, 1, "user", "b", 0, "n"), (100, 1, "user", "b", 0, "n")]
    rows += [(c, t, "user", f"turn {t}", 0, "n") for c in (200, 201) for t in range(300)]  # longer than a task's share
    silent = [(500,), (7,)]
    members: dict[tuple, list[int]] = defaultdict(list)
    said: dict[int, list] = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()} | {500: ()}
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, below = defaultdict(list), {}
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(below[c][0] for c in children[prefix]) or 1, own + sum(below[c][1] for c in children[prefix]))
    expected = {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below[p]) for p, m in members.items()
    }
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    trie = build_trie(turns, spark.createDataFrame(silent, "conv_id long"), short=30)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = list(map(tuple, trie.nodes.select(columns).collect()))
    assert len(found) == len(expected) and set(found) == expected
    ends = {r["conv_id"]: r["depth"] for r in trie.ends.join(trie.nodes.select("node", "depth"), "node").collect()}
    assert ends == {c: len(t) for c, t in whole.items()}


def test_trie_of_nothing_and_hashed_ids(spark):
    import hashlib

    nothing = conversation_prefixes(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r["depth"], r["n_convs"], r["conv_id"]) for r in nothing] == [(0, 0, None)]
    ids = [*range(-5000, 9000, 3), 10**12]
    found = hashed_ends(spark.createDataFrame([(i, 5) for i in ids] + [(4, 6)], "conv_id long, node long")).collect()
    expected = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert {r["node"]: r["sha256"] for r in found} == {5: expected, 6: hashlib.sha256(b"4").hexdigest()}
