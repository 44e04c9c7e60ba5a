"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tables


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    linked = both.where("v > u").join(lowest, "u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(lowest.withColumnRenamed("m", "v")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs from a single root and no root hangs from another node."""
    upper = edges.select(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
    lower = edges.select(F.col("v").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    nodes = upper.unionByName(lower).groupBy("node").agg((F.sum("above") + F.max("below")).alias("roles"))
    return nodes.agg(F.count_if(F.col("roles") > 1)).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``u``, ``v``); the root is its component's smallest node.

    Alternates two star operations until every node hangs from its root.
    Each works on one row per link and minimises before it joins, so a node
    with very many links is never gathered in one place.
    """
    edges = tables.saved(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                         .where("u != v").distinct(), "links")
    while not _settled(edges):
        edges = tables.saved(_small_star(_large_star(edges)), "stars")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
