"""Connected components of a table of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node`` and ``component``.

    ``links`` has two columns of comparable ids; nodes without links do not appear. Every round hangs
    each node's neighbours on the smallest of them, first the larger ones and then the rest, which
    halves long chains, until every node hangs on its component's smallest alone. Minima are combined
    before each shuffle.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min(F.least("node", "to")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        # A node that is its neighbourhood's smallest keeps its links; every other one hangs on the smallest.
        hung = larger.unionByName(least.select("node", F.col("least").alias("to"))).where("to < node").distinct()
        smallest = hung.groupBy("node").agg(F.min("to").alias("least"))
        rest = hung.join(smallest, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(rest.unionByName(smallest.select("node", F.col("least").alias("to"))).distinct(), "links")
    return edges.select("node", F.col("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def only_stars(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = edges.select("node", F.lit(1).alias("links"), F.lit(0).alias("held")).unionByName(
        edges.select(F.col("to").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("held")))
    nodes = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("held").alias("held"))
    return not nodes.agg(F.max(F.col("links") + F.col("held") > 1)).first()[0]
