"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node with an edge.

    ``edges`` has the columns ``a`` and ``b``. Alternates two steps that hook neighbours to the smallest one
    until every component is a star, in a number of turns that grows with the logarithm of its size. Each step
    takes minima with map-side combining, so a node may have any number of neighbours.
    """
    stars = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    state = _state(stars)
    while state[0]:
        # Hook each larger neighbour of a node to the node's smallest neighbour.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hooked = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        # Hook each node and its smaller neighbours to the smallest of them.
        least = hooked.groupBy("a").agg(F.min("b").alias("least"))
        smaller = hooked.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = written(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        before, state = state, _state(stars)
        if before == state:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
