"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypanel.llm.common import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to its smallest one.

    Both tables joined are plain scans, so Spark splits the rows of a node
    with very many neighbours over several tasks.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = stored(both, "neighbours")
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    joined = both.join(least, "a")
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return stored(linked.where("a <> b").distinct(), "stars")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node with a link, and the smallest node it can reach.

    ``edges`` has columns a and b of one orderable type; links to null or to
    the node itself count for nothing.  Alternating rounds attach neighbours to
    ever smaller nodes until each component is a star around its smallest node;
    the rounds grow with the logarithm of the longest path.  Only two numbers a
    round reach the driver.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
