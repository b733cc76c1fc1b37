"""Connected components of a graph that is kept in DataFrames only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    rest = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).union(rest)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    Distributed union-find: every pass hangs nodes below the smallest one known until each
    component is a star, which takes a few passes for any shape. Passes write to the
    checkpoint folder. Links may repeat; links with a null end or to oneself link nothing.
    """
    u, v = F.col(a), F.col(b)
    edges = links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    state = None
    while True:
        edges = materialize(_link_smaller(_link_larger(edges)).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())
