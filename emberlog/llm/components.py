"""Connected components of a large graph by alternating stars.

Every round hangs each node's neighbours on its smallest neighbour, first the
larger ones, then the smaller ones, until each component is one star around
its smallest node.  Rounds grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.storage import stored


def _joined_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``m``, the smallest v of each u.

    The small table is written first: Spark then knows its size and can either
    broadcast it or split the partitions of a node with very many links.
    """
    smallest = stored(links.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    return links.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (two columns).

    Returns (node, component) for every node that has a smaller one in its
    component.  Null ends, links from a node to itself and repeats are ignored.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == seen or found[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = found
        both = edges.union(edges.select("v", "u"))
        large = _joined_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = stored(large.distinct(), "large-star")
        small = _joined_to_smallest(large)
        edges = stored(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v"))).distinct(),
            "small-star",
        )
