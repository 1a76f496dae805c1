"""Connected components of a graph given as pairs of ids, by repeated minimum stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them. Expects a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; the component is its smallest node.

    edges has two id columns; direction, repeats and loops do not matter. Null ids are ignored. The number of
    rounds grows with the logarithm of the longest path, and each round is written to the shared folder.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    current = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((a != b)).distinct())
    state = None
    while True:
        # the stars are final when a round changes none of them
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        current = stored(_small_star(_large_star(current)))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
