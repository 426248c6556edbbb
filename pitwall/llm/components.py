"""Connected components of a distributed graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.sinks import materialized


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node reachable from it, without the smallest
    nodes themselves. Each pass links the larger neighbours of a node to the
    smallest one, then the smaller ones; stars remain after a number of passes
    that grows with the logarithm of the longest path. Passes are written to
    the shared folder, so that a lost executor costs one pass at most.
    """
    edges = materialized(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    seen = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        stars = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialized(stars.union(lowest).distinct(), "components")
