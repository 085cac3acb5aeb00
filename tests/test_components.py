"""Connected components over shared keys equal a union-find over the same edges."""

from __future__ import annotations

from collections import defaultdict

from feedworks.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for node, key in edges:
        parent.setdefault(node, node)
    for node, key in edges:
        if key is None:
            continue
        if key in first:
            a, b = find(first[key]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[key] = node
    members = defaultdict(set)
    for n in parent:
        members[find(n)].add(n)
    return {n: min(members[find(n)]) for n in parent}


def test_long_chain_hot_key_and_null_keys(spark):
    edges = []
    # A chain 1000-999-...-701 whose smallest id sits at the far end, so the
    # label has to travel 300 hops.
    for i in range(701, 1000):
        edges.append((i, f"c{i}"))
        edges.append((i + 1, f"c{i}"))
    # One hot key shared by many nodes, joined to the chain's far end.
    for i in range(2000, 2400):
        edges.append((i, "hot"))
    edges.append((1000, "hot"))
    # Null keys link nothing; repeated edges change nothing.
    edges += [(5000, None), (5001, None), (5002, "solo"), (5002, "solo")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want
    assert got[2399] == 701
    assert got[5000] == 5000 and got[5001] == 5001
