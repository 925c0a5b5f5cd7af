"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from promolens.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node that an edge names; component is its smallest node.

    ``edges`` has two columns of comparable, non-null node ids.  Each pass hangs the
    larger neighbours of every node, then the smaller ones, on the smallest node it
    knows, so path lengths shrink by half and each component ends as a star.  Nodes
    are only ever grouped by partial minima, never collected, so a node with any
    number of neighbours is fine.
    """
    a, b = edges.columns
    stars = saved(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .where("node <> root").distinct(), "components")
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root")))
        larger = larger.where("node <> root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node")
        after = saved(smaller.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                      .union(least.select("node", F.col("low").alias("root"))).distinct(), "components")
        # Finished when every node hangs on one root and no root hangs on another node.
        unfinished = (after.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
                      .union(after.join(after.select(F.col("node").alias("root")), "root", "left_semi")
                             .select("node")))
        stars = after
        if unfinished.isEmpty():
            break
    return stars.select(F.col("node").alias("id"), F.col("root").alias("component")).union(
        stars.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct())
