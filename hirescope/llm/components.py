"""Connected components of a graph of any size, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node and the smallest node it can reach.

    ``links`` has columns a and b.  Each round hangs a node's neighbours on its
    smallest neighbour, first the larger ones, then the smaller ones; after a
    few rounds every node hangs on its component's smallest.  A node's
    neighbours are never gathered: minima are taken before the shuffle, and a
    node with very many links is split by adaptive joins.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u > v").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum((F.xxhash64("u", "v") % 1_000_000_007))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
