"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the least node reachable) of every node that has a link.

    ``links`` has columns a and b. Two steps alternate until nothing changes: every node passes its
    least neighbour to its larger neighbours, then to its smaller ones. Paths halve each time, so
    the number of rounds grows with the logarithm of the longest path. Each round only aggregates
    and joins, which splits nodes with very many links over tasks, and starts from stored links.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, seen = stored(ordered, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = larger.distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("m"))
        smaller = stars.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(smaller.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
