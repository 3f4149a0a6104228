"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of an undirected graph is connected to.

    `links` has two columns of node ids of one type.  Each round moves every
    node's neighbours to the smallest of them, first the larger neighbours and
    then the smaller ones, until all components are stars around their
    smallest node.  Long chains shrink by half each round, so rounds grow with
    the logarithm of the longest one, and there is no limit on them.  Every
    round ends in a checkpoint in the shared folder.

    Returns `node` and `component`, for nodes with a link to another node.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    ).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        edges = _to_smallest(both).where(F.col("old") > F.col("node")).select(
            F.col("old").alias("node"), F.col("smallest").alias("component")
        ).distinct()
        edges = _to_smallest(edges).select(F.explode(F.array("node", "old")).alias("node"), F.col("smallest").alias("component"))
        edges = edges.where(F.col("node") != F.col("component")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (node, old) with the smallest among the node and its neighbours."""
    smallest = edges.groupBy("node").agg(F.min("component").alias("m")).select(
        "node", F.least("node", "m").alias("smallest")
    )
    return edges.withColumnRenamed("component", "old").join(smallest, "node")
