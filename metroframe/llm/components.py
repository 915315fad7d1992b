"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): the smallest id reachable from each id that has a link to another.

    Each pass points every vertex at the smallest neighbour it can see; passes needed
    grow with the logarithm of the longest path.  Minima are combined before the
    shuffle, so a vertex with very many links is no hot spot.
    """
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    seen = _fingerprint(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").where("v <> m")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        # A component's root has only larger neighbours, which now all point at it.
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(least.select("hi", "m")).distinct())
        edges = small.checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        seen = now
