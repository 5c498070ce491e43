"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import saved


def _to_smallest(arcs: DataFrame, upward: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them and the node itself.

    ``upward`` links only neighbours above the node, else ``arcs`` lead from larger to
    smaller nodes and the node itself is linked too. The smallest comes from an aggregate
    and is joined back, so a node with very many neighbours isn't one task's work.
    """
    least = arcs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    joined = arcs.join(least, "u")
    if upward:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = least.select("u", F.col("least").alias("v"))
    return joined.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v")).union(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and its component's smallest node, for every node of ``edges`` (columns u and v).

    Alternates linking larger neighbours and smaller neighbours to the smallest one until
    every component is a star; that takes a number of rounds logarithmic in its size.
    """
    stars = saved(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = saved(_to_smallest(_to_smallest(both, upward=True).distinct(), upward=False))
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
