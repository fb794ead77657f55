"""Connected components of a bipartite id-attribute graph by min-label propagation.

Each id starts labelled with itself.  Every round, each attribute takes the
smallest label of its ids, each id the smallest label of its attributes, and
then each id takes its label's own label (a shortcut that halves label chains,
so rounds grow roughly with the logarithm of the longest chain rather than its
length).  Labels only ever move to smaller ids of the same component, and the
loop stops when no label changes, so the result is exact for any graph.  Each
round is a few aggregations and joins; the label table is checkpointed every
round so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def connected_components(edges: DataFrame, node: str, attribute: str, nodes: DataFrame | None = None) -> DataFrame:
    """(node, label) where label is the smallest node id in the node's component.

    ``edges`` holds (node, attribute) pairs; ``nodes`` lists every node (nodes
    without edges form components of one).
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(attribute).alias("a")).distinct().checkpoint()
    all_nodes = (nodes.select(F.col(node).alias("n")) if nodes is not None else e.select("n")).distinct()
    labels = all_nodes.withColumn("label", F.col("n")).checkpoint()
    while True:
        attr_label = e.join(labels, "n").groupBy("a").agg(F.min("label").alias("al"))
        node_best = e.join(attr_label, "a").groupBy("n").agg(F.min("al").alias("nl"))
        spread = labels.join(node_best, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        of_label = spread.select(F.col("n").alias("label"), F.col("label").alias("l2"))
        jumped = (
            spread.join(of_label, "label", "left")
            .select("n", F.least(F.col("label"), F.coalesce(F.col("l2"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        moved = jumped.alias("new").join(labels.alias("old"), "n").filter(F.col("new.label") != F.col("old.label"))
        labels = jumped
        if moved.isEmpty():
            break
    return labels.select(F.col("n").alias(node), F.col("label"))
