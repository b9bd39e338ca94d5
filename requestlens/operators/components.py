"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts labelled with itself. Each round, an edge offers both of
its ends the smaller label of the two, every node keeps the smallest label
offered, and then each node takes the label of its label (pointer
jumping), which halves long chains per round. Labels are written to the
session's shared checkpoint folder every round, so the plan does not grow
with the rounds and a lost executor recomputes one round at most.
The loop ends when a round changes no label, which happens because labels
only fall; only that fact reaches the driver. The final label of a node is the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.operators.materialize import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has one column `node`; `edges` has `src` and `dst` of the same
    type (any orderable type, including structs). Nodes without edges are
    their own component. Returns (node, component).
    """
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")), "components")
    links = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "components")
    changed = not links.isEmpty()
    while changed:
        src_l = labels.select(F.col("node").alias("src"), F.col("label").alias("_ls"))
        dst_l = labels.select(F.col("node").alias("dst"), F.col("label").alias("_ld"))
        offered = links.join(src_l, "src").join(dst_l, "dst").select(
            F.explode(F.array("src", "dst")).alias("node"), F.least("_ls", "_ld").alias("label")
        )
        best = offered.groupBy("node").agg(F.min("label").alias("_best"))
        smallest = labels.join(best, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", "_best").alias("label")
        )
        smallest = materialize(smallest, "components")
        parents = smallest.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        jumped = smallest.join(parents, "label", "left").select(
            "node", F.least("label", "_grand").alias("label"), (F.least("label", "_grand") != F.col("_old")).alias("_changed")
        )
        written = materialize(jumped, "components")
        changed = not written.where("_changed").isEmpty()
        labels = written.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))
