"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.tables import stored


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node that it knows."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _with_least_neighbour(both).withColumn("low", F.least("u", "low"))
    return near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    near = _with_least_neighbour(edges)
    return (near.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
            .where("u > v").distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge to another; component is the smallest node.

    Edges are undirected; repeated ones, self-links and ones with a null end
    change nothing. Nodes may have any type that Spark can order. A node with
    very many edges meets only sums made before the shuffle and joins that
    adaptive execution can split, and no component is gathered anywhere. The
    number of passes grows with the logarithm of the longest chain.
    """
    a, b = F.col(left), F.col(right)
    now = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .distinct(), "components")
    before = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == before or digest[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct())
        before = digest
        now = stored(_small_star(_large_star(now)), "components")
