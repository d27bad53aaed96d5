"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercato.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links (a, b).

    Links are replaced by links to smaller nodes in two turns, over and over:
    a node's larger neighbours move to its smallest neighbour, then its smaller ones
    do. Components shrink to stars in about as many steps as the logarithm of their length.
    Each step is joins and minima over links, so a node with very many neighbours is no special case.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before = None
    while True:
        now = staged(now, "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = moved.groupBy("hi").agg(F.min("lo").alias("m"))
        now = (moved.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
               .union(least.select("hi", "m")).distinct())
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(now.select("lo", "lo")).distinct()
