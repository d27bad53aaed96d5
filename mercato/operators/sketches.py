"""Bounded-memory summaries: frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F


def frequent_items(df: DataFrame, item: str, phi: float, eps_fraction: float = 0.1) -> DataFrame:
    """Items holding at least ``phi`` of the rows, with estimated counts.

    Spark's mergeable top-k sketch tracks enough items that an estimate is off by less than
    half of ``eps_fraction * phi`` of all rows. So every item with at least ``phi`` of
    the rows is returned, and none with less than ``1 - eps_fraction`` times that.
    """
    allowed = eps_fraction * phi / 2
    top, tracked = math.ceil(1 / (phi - allowed)) + 1, math.ceil(4 / allowed)
    found = df.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({item}, {top}, {tracked}) FILTER (WHERE {item} IS NOT NULL)").alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * (phi - allowed))
            .select(F.col("item").alias(item), F.col("count").cast("bigint").alias("est_units")))
