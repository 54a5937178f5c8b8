"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``(v, u)`` edges with ``least``, the smallest of ``v`` and its neighbours.

    Aggregates before the join, so a vertex with very many edges is combined
    where its edges lie and its join partition can be split.
    """
    least = edges.groupBy("v").agg(F.min("u").alias("least"))
    return edges.join(least, "v").withColumn("least", F.least("least", "v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of the ``(a, b)`` links.

    ``component`` is the smallest vertex that can be reached.  Rounds of large
    and small stars hang all vertices directly below that smallest one; the
    number of rounds grows with the logarithm of the longest path.  Each round
    is checkpointed.  Links with a null end are ignored.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        large = _to_smallest(both).filter("u > v").select(F.col("u").alias("v"), F.col("least").alias("u"))
        large = large.distinct()
        small = _to_smallest(large)
        edges = small.select(F.col("u").alias("v"), F.col("least").alias("u")).unionByName(
            small.select("v", F.col("least").alias("u"))).filter("v != u").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()
    return edges.select(F.col("v").alias("vertex"), F.col("u").alias("component")).unionByName(roots)
