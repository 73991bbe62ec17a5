"""Connected components of a bipartite membership graph.

Nodes (say systems) are connected when they share a ``via`` value (say a
platform).  Labels propagate as minima: each ``via`` takes the smallest label
of its nodes, each node the smallest label of its ``via`` values.  Every
round is two grouped aggregations that Spark combines map-side, so a
``via`` value shared by very many nodes never lands whole in one task, and
no pairs of nodes are ever materialised.

Propagation alone needs as many rounds as the longest path in the graph.
Each round therefore also jumps pointers: a node's label is itself a node,
and the node takes that node's label when it is smaller.  Label chains halve
every round, so a long chain of joint missions settles in a logarithmic
number of rounds.  Each round's labels are checkpointed, keeping the lineage
(and recovery after a lost executor) one round long.  Rounds repeat until no
label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(edges: DataFrame, node: str, via: str,
                         label: str = "cluster_id") -> DataFrame:
    """``(node, label)`` where label is the smallest node id of the node's component."""
    checkpoint_dir(edges.sparkSession)
    links = edges.select(node, via).where(F.col(node).isNotNull()).distinct() \
        .checkpoint(eager=True)
    linked = links.where(F.col(via).isNotNull())
    # The first round needs no labels yet: a node's first label is the
    # smallest node sharing one of its via values (itself if none).
    via_min = linked.groupBy(via).agg(F.min(node).alias("_via_label"))
    node_min = linked.join(via_min, via).groupBy(node).agg(F.min("_via_label").alias("_new"))
    labels = (links.select(node).distinct().join(node_min, node, "left")
              .select(node, F.least(F.col(node), F.coalesce("_new", F.col(node))).alias("_label"))
              .checkpoint(eager=True))
    while True:
        parents = labels.select(F.col(node).alias("_parent"), F.col("_label").alias("_grand"))
        jumped = (labels.join(parents, F.col("_label") == F.col("_parent"), "left")
                  .select(node, F.col("_label").alias("_start"),
                          F.least("_label", F.coalesce("_grand", "_label")).alias("_label")))
        via_min = linked.join(jumped, node).groupBy(via).agg(F.min("_label").alias("_via_label"))
        node_min = linked.join(via_min, via).groupBy(node).agg(F.min("_via_label").alias("_new"))
        updated = (jumped.join(node_min, node, "left")
                   .select(node, F.least("_label", F.coalesce("_new", "_label")).alias("_label"),
                           F.col("_start"))
                   .select(node, "_label", (F.col("_label") < F.col("_start")).alias("_changed"))
                   .checkpoint(eager=True))
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("_label", label)
