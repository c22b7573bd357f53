"""Connected components of links between rows, as rounds of joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.sources.store import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it can reach) for every id in the first two columns of ``links``.

    Each round hangs the larger neighbours of every id on its smallest neighbour, then the smaller ones. Long chains
    shrink by half a round or better; the rounds end when nothing moves. Links from an id to itself count for nothing.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    edges, before = checkpointed(edges), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()) != before:
        before = state
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        hung = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        hung = hung.distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        rest = hung.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = checkpointed(rest.unionAll(least.select("high", F.col("least").alias("low"))).distinct())
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
