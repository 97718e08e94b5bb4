"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.llm.batches import materialise


def _star(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the least of a's neighbours and a itself as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of an edge (a, b) other than roots.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node it knows. Each step
    shortens paths, so their number grows with the logarithm of the longest path.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        linked = _star(large)
        small = linked.select("a", F.col("least").alias("b")).union(
            linked.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        edges = materialise(small.distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
