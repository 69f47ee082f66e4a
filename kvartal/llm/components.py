"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node, as (``node``, ``component``).

    ``links`` has the columns ``a`` and ``b``; both are numbers. Each round hangs
    the neighbours of a node on the smallest of them, first the larger ones, then
    the smaller, until only stars are left. No neighbourhood is gathered.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        seen = state
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select("low", "least").union(least)
        edges = staged(small.toDF("high", "low").distinct(), "links")
