"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `component` (the smallest node reachable) of every node with a link to another.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    node next to it, so distances shrink by a constant factor and rounds grow with the
    logarithm of the longest chain. Minima are partial aggregates and the joins can split a
    node that holds a large share of the links. Links with a null end count for nothing.
    """
    pair = lambda x, y: F.struct(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
    edges = links.where(F.col(a) != F.col(b)).select(pair(F.col(a), F.col(b)).alias("e")).select("e.*").distinct().checkpoint()
    size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    while size[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        down = hung.join(low, "u").select(F.explode(F.array(pair(F.col("u"), F.col("m")), pair(F.col("v"), F.col("m")))).alias("e"))
        edges = down.select("e.*").where("u != v").distinct().checkpoint()
        before, size = size, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            break
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
