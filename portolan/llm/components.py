"""Connected components of a table of links, by alternating star contraction.

Each pass first points a node's larger neighbours at its smallest neighbour
(large star) and then its smaller neighbours and itself at the smallest one
(small star).  The number of passes grows with the logarithm of the longest
chain, every pass is a grouped minimum and a join over at most as many links
as before, and each result is written to the shared checkpoint folder.  It is
done as soon as every node but the smallest has one link, to the smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import settle


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links from the neighbours of each node ``u`` (the larger or the smaller ones) to the smallest of ``u`` and them."""
    near = links.select("u", "v")
    if larger:
        near = near.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = near.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    if larger:
        out = near.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = near.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        out = out.unionByName(lowest.select("u", F.col("low").alias("v")))
    return out.where(F.col("u") > F.col("v")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end ``u`` has one link only, to a node that is no larger end itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for each node of ``links`` (u, v) that has a link to another.

    Links may repeat, point either way or join a node to itself; null ends are ignored.
    """
    ordered = links.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = settle(ordered.distinct())
    while not _are_stars(current):
        current = settle(_star(_star(current, larger=True), larger=False))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
