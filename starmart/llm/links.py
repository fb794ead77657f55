"""Connected components of a link table: each node's smallest reachable node.

Every round a node takes the smallest label among its neighbours and then its
label's own label, so long chains shrink by about half per round.  Rounds end when
no label moves.  Each round is a few joins on the nodes that have links; nodes
without links never enter.  The labels are checkpointed every round, so a lost
executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node of ``links``, whose pairs (a, b) count both ways."""
    checkpoint_dir(links.sparkSession)
    one = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    both = one.union(one.select("v", "u")).distinct().checkpoint()
    labels = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("u").alias("v"), "label"), "v")
            .groupBy("u")
            .agg(F.min("label").alias("near"))
        )
        spread = labels.join(near, "u").select("u", "label", F.least("label", "near").alias("next"))
        of_next = labels.select(F.col("u").alias("next"), F.col("label").alias("jump"))
        moved = spread.join(of_next, "next").select(
            "u", F.least("next", "jump").alias("label"), (F.least("next", "jump") < F.col("label")).alias("moved")
        )
        moved = moved.checkpoint()
        labels = moved.select("u", "label")
        if moved.filter("moved").isEmpty():
            return labels.select(F.col("u").alias("node"), "label")
