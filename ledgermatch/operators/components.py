"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.sources.staging import stage


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has columns ``a`` and ``b``; the result ``node`` and
    ``component``, a row per node that has a link to another. Each round
    replaces links by links to smaller nodes (Kiveris and others, "Connected
    components in MapReduce and beyond", 2014), so the rounds grow with the
    logarithm of the longest chain. Rows of a round are never more than twice
    the links; minima are combined before each shuffle, and no group is
    gathered.
    """
    smaller, larger = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = stage(links.where("a <> b").select(smaller, larger).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        # Larger neighbours move to a node's smallest one.
        star = edges.join(least.withColumnRenamed("node", "low"), "low").select(F.col("least").alias("low"), "high")
        # So do the smaller ones, the node itself included.
        star = stage(star.where("low <> high").distinct(), "links")
        own = star.groupBy("high").agg(F.min("low").alias("least"))
        moved = star.join(own, "high").select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
        edges = stage(moved.where("low <> high").select("low", "high").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
