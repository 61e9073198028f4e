"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _linked_to_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Links the neighbours of every node to the least node among them and the node itself.

    With `smaller_only` these are the smaller neighbours and the node, else the larger neighbours.
    """
    ways = edges if smaller_only else edges.union(edges.select("low", "high"))
    ways = ways.toDF("node", "other")
    least = ways.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    linked = ways.join(least, "node")
    if smaller_only:
        links = linked.select("other", "least").union(least.select("node", "least"))
    else:
        links = linked.where("other > node").select("other", "least")
    return links.toDF("high", "low").where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its least node: (node, component).

    `edges` has two columns of one orderable type; loops and rows with nulls are ignored. Links are moved
    towards the least node in turns, over larger and over smaller neighbours, until every component is a
    star. That takes about as many turns as the logarithm of the number of nodes, also for long chains.
    """
    a, b = edges.columns
    current = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a) != F.col(b)).distinct())
    digest = lambda rows: rows.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
    before = None
    while (now := digest(current)) != before:
        before = now
        current = stored(_linked_to_least(_linked_to_least(current, smaller_only=False), smaller_only=True))
    return current.toDF("node", "component").union(current.select("low", "low").distinct())
