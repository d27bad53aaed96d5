"""Aggregate a child table per parent key and attach it to the parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def attach_rollup(parent: DataFrame, child: DataFrame, key: str, measures: dict[str, Column]) -> DataFrame:
    """Left-join ``child`` aggregated by ``key`` onto ``parent``.

    The aggregate runs before the join (partial then final hash aggregate), so
    only one row per key crosses the join's shuffle. A parent with no children
    gets NULL measures, and children without a parent are dropped.
    """
    rolled = child.groupBy(key).agg(*[expr.alias(name) for name, expr in measures.items()])
    return parent.join(rolled, key, "left")
