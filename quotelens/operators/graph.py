"""Connected components of a bipartite graph.

Nodes are of two kinds, *left* (e.g. markets) and *right* (e.g. products),
and edges only join a left node to a right node. Each left node first links
all its right nodes to the least one, which leaves a graph of right nodes
only: a product sold in every market is one node there, however many markets
sell it. Every node then points to a smaller node of its component. Each round
offers the pointers of neighbours to a node and to the node it points to, and
follows every pointer one step further, so that even a long chain settles in
about as many rounds as the logarithm of its length. Pointers are
checkpointed each round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.session import cut_lineage


def least_connected(links: DataFrame) -> DataFrame:
    """The least node connected to each node: ``node, least``. ``links`` has the columns ``a`` and ``b``."""
    links = cut_lineage(links.union(links.select("b", "a")).distinct())
    pointers = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("least")))
    while True:
        targets = pointers.select(F.col("node").alias("least"), F.col("least").alias("next"))
        followed = cut_lineage(pointers.join(targets, "least").select("node", "least", "next"))
        offered = (
            links.join(followed.select(F.col("node").alias("b"), "next"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("next").alias("offer"))
        )
        known = followed.join(offered, "node")
        own = F.struct("node", F.least("next", "offer").alias("least"), F.col("least").alias("before"))
        target = F.struct(F.col("least").alias("node"), F.col("offer").alias("least"), F.lit(None).cast("string").alias("before"))
        updated = cut_lineage(
            known.select(F.inline(F.array(own, target))).groupBy("node").agg(F.min("least").alias("least"), F.max("before").alias("before"))
        )
        pointers = updated.select("node", "least")
        if updated.where("least != before").isEmpty():
            return pointers


def bipartite_components(
    edges: DataFrame,
    left: Sequence[str],
    right: str,
    label_col: str = "component",
) -> DataFrame:
    """Label every left node with the least ``right`` key of its connected component.

    ``edges`` has the left key columns and the right key column, a string;
    repeated edges are fine. Returns one row per left node: ``left..., label_col``.
    """
    left = list(left)
    edges = cut_lineage(edges.select(*left, right).distinct())
    first = cut_lineage(edges.groupBy(*left).agg(F.min(right).alias("node")))
    links = edges.join(first, left).select(F.col(right).alias("a"), F.col("node").alias("b"))
    return first.join(least_connected(links), "node").select(*left, F.col("least").alias(label_col))
