"""Keep one row per key.

Both operators are a ``row_number() = 1`` filter over a window partitioned by
the key. Spark plans it as a hash exchange on the key with a partial
``WindowGroupLimit`` on each side of the shuffle, so a key's repeated rows are
cut to one before they move, and the survivor is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The row greatest on ``order_cols`` (compared left to right) for each key."""
    return _keep_first(df, keys, [F.col(c).desc_nulls_last() for c in order_cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] | None = None) -> DataFrame:
    """The row smallest on ``order_cols`` (code-point order, NULL first) for each key.

    Without ``order_cols`` the other columns, in frame order, decide.
    """
    if order_cols is None:
        order_cols = [c for c in df.columns if c not in keys]
    return _keep_first(df, keys, [F.col(c).asc_nulls_first() for c in order_cols])
