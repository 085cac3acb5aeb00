"""Connected components by iterative minimum-label propagation.

Nodes are linked through shared keys (a bipartite node-key graph), so a key
shared by many nodes adds one edge per node rather than one per pair. Each
round sends the smallest label of each key's nodes to the key, then back to
the nodes, and then lets every node take its label's own label (pointer
jumping), which shortens long chains geometrically instead of one hop per
round. Labels only ever decrease and are always node ids of the same
component, so the loop runs until no label changes, with no round cap.

The grouped minimums are combined map-side, so a hot key holding a third of
all nodes does not gather them in one task. Labels are checkpointed every
round to cut the lineage, so a lost executor recomputes one round, not all
of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.sources.silver import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for ``edges(node, key)``; the component is the smallest node id.

    ``node`` must be orderable; every node that appears in ``edges`` is labelled.
    """
    spark = edges.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is configured
    edges = edges.select("node", "key").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        # Stored before it is joined, so that a key with very many edges can be split in the join.
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label")).checkpoint()
        node_min = edges.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("cand"))
        hopped = labels.join(node_min, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        # A node's label is a node of its component; that node's label is too.
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        updated = (
            hopped.join(parent, "label", "left")
            .select("node", "old", F.least("label", F.coalesce("grand", "label")).alias("label"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
