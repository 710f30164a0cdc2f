"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex: columns vertex and component.

    ``edges`` has long columns a and b.  Every round links the neighbours of a vertex to the smallest of
    them, first the larger ones and then the smaller ones, until each component is one star.  Rounds
    are checkpointed, so they survive lost executors, and grow with the logarithm of a path's length.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = (small.select("a", F.col("m").alias("b")).union(small.filter("b > m").select("b", "m"))).distinct().checkpoint()
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
