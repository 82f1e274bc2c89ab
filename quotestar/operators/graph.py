"""Connected components of a two-sided graph, as iterated DataFrame joins.

Nodes on the left side (for example tickers) take as label the least left
node of their component. Each round spreads labels two hops (left to right
and back) and then short-cuts every label to its own label's label, which
roughly halves the remaining path lengths. The labels are checkpointed to
the shared checkpoint folder every round, so the plan does not grow and a
lost executor only costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(
    left_nodes: DataFrame,
    edges: DataFrame,
    left: str,
    right: str,
) -> DataFrame:
    """(left, label) for every left node; label is the least left node of its component.

    `left_nodes` has one column `left` with every left node (nodes without
    edges stay alone). `edges` has distinct (left, right) pairs, no NULLs.
    """
    labels = left_nodes.select(F.col(left), F.col(left).alias("label"))
    done = False
    while not done:
        right_labels = edges.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        pulled = edges.join(right_labels, right).select(left, "label")
        spread = labels.unionByName(pulled).groupBy(left).agg(F.min("label").alias("label"))
        # Short-cut: a node may take its label's own label, which lies in the same component.
        hop = spread.select(F.col(left).alias("label"), F.col("label").alias("label2"))
        jumped = spread.join(hop, "label", "left").select(
            left, F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), left).where(F.col("label") != F.col("old"))
        done = changed.isEmpty()
        labels = jumped
    return labels


def component_sizes(labels: DataFrame, edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per left node: its label, and the numbers of left and right nodes in its component."""
    lefts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("lefts"))
    rights = (
        edges.join(labels, left)
        .select(right, "label")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("rights"))
    )
    sizes = lefts.join(rights, "label", "left").select(
        "label", "lefts", F.coalesce(F.col("rights"), F.lit(0)).cast("long").alias("rights")
    )
    return labels.join(sizes, "label")
