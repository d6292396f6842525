"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node``, ``component``. ``edges`` has longs ``a`` and ``b``.

    Edges are rewritten until every component is a star around its smallest node: first each node's larger
    neighbours move to its smallest neighbour, then each node and its smaller neighbours do. Minima are
    summed up before rows move, and joins on busy nodes can be split, so no node's edges meet in one task.
    The number of passes grows with the logarithm of the longest path. Nodes without edges are left out.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least).distinct(), "component_edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("b", "b"))
