"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the smallest node that it is connected to.

    Each step hangs the neighbours of a node on the smallest of them, first the larger ones, then
    the smaller ones. The table never grows beyond its edges, and the number of steps grows with
    the logarithm of a component's width. Returns (node, component); edges with nulls and loops
    are left out, and an empty table gives an empty one.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _content(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        larger = both.withColumn("least", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = F.min("b").over(Window.partitionBy("a"))
        smaller = larger.withColumn("least", least).select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")
        )
        edges = stored(smaller.select("edge.*").where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _content(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
