"""Rank rows by whole-number keys with a distributed radix sort.

The keys form one long number, which is sorted digit by digit from its last digit to its first. Each
pass is a stable counting sort: every block of positions counts its digits, running totals over digits
and blocks give the place of each block's first row with a digit, and rows move to their new places. All
blocks hold the same number of rows, however the keys are spread, so no task grows with the data or with ties.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from mercato.llm.staging import staged

DIGIT_BITS = 11
#: Positions in one block.
BLOCK = 1 << 15


def counting_pass(rows: DataFrame, key: str, low: int, shift: int, block: int) -> DataFrame:
    """``rows`` with ``position`` changed to their places by one digit of ``key``; equal digits keep their order."""
    digit = F.shiftrightunsigned(F.col(key) - F.lit(low), shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
    dealt = rows.withColumn("block", F.expr(f"position div {block}")).withColumn("digit", digit)
    counts = staged(dealt.groupBy("block", "digit").agg(F.count(F.lit(1)).alias("n")), "digit-counts")
    totals = np.zeros(1 << DIGIT_BITS, np.int64)
    for found in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect():  # one row per digit at most
        totals[found.digit] = found.n
    lower = np.cumsum(totals) - totals
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = counts.select("block", "digit", earlier.alias("start"))

    def place(held: pa.Table, starts: pa.Table) -> pa.Table:
        digits = held.column("digit").to_numpy()
        order = np.lexsort((held.column("position").to_numpy(), digits))
        first = lower.copy()
        first[starts.column("digit").to_numpy()] += starts.column("start").to_numpy()
        ordered = digits[order]
        within = np.arange(len(order)) - np.searchsorted(ordered, ordered)
        moved = held.take(pa.array(order)).drop_columns(["block", "digit"])
        at = moved.column_names.index("position")
        return moved.set_column(at, "position", pa.array(first[ordered] + within))

    return staged(dealt.groupBy("block").cogroup(starts.groupBy("block")).applyInArrow(place, rows.schema), "sorted")


def ranked(rows: DataFrame, keys: list[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with ``rank`` from 1, by ``keys`` ascending, the first being the most significant.

    Keys are long columns without nulls. Rows equal in all keys get successive ranks in any order.
    """
    rows = staged(rows.withColumn("position", F.monotonically_increasing_id()), "unsorted")
    found = rows.agg(F.count(F.lit(1)).alias("n"), *(f(k).alias(f"{f.__name__}_{i}") for i, k in enumerate(keys) for f in (F.min, F.max))).first()
    if found.n:
        blocks = -(-found.n // block)
        # Any distinct positions do to start with, as long as they fill the blocks evenly.
        rows = rows.withColumn("position", F.expr(f"pmod(position, {blocks}) * {block} + pmod(position div {blocks}, {block})"))
        for i, key in reversed(list(enumerate(keys))):
            low, high = found[f"min_{i}"], found[f"max_{i}"]
            for shift in range(0, (high - low).bit_length(), DIGIT_BITS):
                rows = counting_pass(rows, key, low, shift, block)
        if all(found[f"min_{i}"] == found[f"max_{i}"] for i in range(len(keys))):
            rows = counting_pass(rows, keys[0], found.min_0, 0, block)
    return rows.withColumn("rank", F.col("position") + 1).drop("position")
