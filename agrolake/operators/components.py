"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.sources.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable from it, for the ends of ``links``
    (a, b) that aren't the smallest of their component.

    In turns, each node hands its larger and then its smaller neighbours to its smallest
    one.  Every component becomes a star within about the logarithm of its length in
    turns, and no node's neighbours are ever gathered in one place.
    """
    def hung(edges: DataFrame, from_larger: bool) -> DataFrame:
        """Links (node, smaller node): neighbours on one side of each node go to its smallest."""
        if from_larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = edges.join(least, "a")
        if from_larger:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b")))
        return moved.filter("a > b").distinct()

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
        edges = staged(hung(hung(edges, True), False), "links")
