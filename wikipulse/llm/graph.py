"""Connected components of large link graphs by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.storage import saved


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour of u; counted before the join, so a hub is no hot group."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
    joined = _smallest(large)
    small = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(joined.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``: component is the smallest id it reaches.

    Links may repeat, point either way or join an id to itself; those with a null end are ignored.
    Every round hangs nodes under smaller ones; the number of rounds grows with the logarithm of
    the longest chain.  An empty table gives an empty result.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    edges = saved(edges, "links")
    before = edges.agg(state).first()[0]
    while before[0]:
        edges = saved(_round(edges), "stars")
        after = edges.agg(state).first()[0]
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
