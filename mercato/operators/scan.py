"""Ordered scans (running totals, row numbers, previous values) without
funnelling a whole table or a hot group through one task.

``global_running_total`` ranks a whole table: a range-partitioned sort spreads
the rows over many tasks, a reliable checkpoint pins that order, one small job
sums each partition (one row per partition reaches the driver), and a pandas
pass adds the partition's offset to its local cumulative sums.

``sequence_in_groups`` numbers rows within a group in a given order. Groups are
cut into buckets that follow the order (for example the day of an event time);
each bucket is numbered locally, bucket summaries (one row per group and
bucket) carry the offsets and the last value across bucket edges. A hot group
is thereby spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from mercato.session import cut_lineage


def global_running_total(df: DataFrame, order: Sequence[Column], value: str, scale: int = 2,
                         rank_name: str = "rank", total_name: str = "running_total") -> DataFrame:
    """Add a 1-based global ``rank`` in ``order`` and the running sum of ``value``.

    ``value`` is a decimal with ``scale`` digits; sums are exact (integers of
    the smallest unit). The order must be total (end it with a unique column).
    """
    units = 10 ** scale
    staged = cut_lineage(df.orderBy(*order)
                         .withColumn("_units", (F.coalesce(F.col(value), F.lit(0)) * F.lit(units)).cast("long")))
    parts = staged.groupBy(F.spark_partition_id().alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_units").alias("s")).collect()
    parts = sorted((r["p"], r["n"], r["s"] or 0) for r in parts)
    n_before = [0] + list(accumulate(n for _, n, _ in parts))[:-1]
    s_before = [0] + list(accumulate(s for _, _, s in parts))[:-1]
    # One entry per partition, shipped once per executor as a broadcast variable.
    offsets = df.sparkSession.sparkContext.broadcast(
        {p: (nb, sb) for (p, _, _), nb, sb in zip(parts, n_before, s_before)})

    out_schema = T.StructType(staged.schema.fields + [
        T.StructField(rank_name, T.LongType()), T.StructField("_run_units", T.LongType())])

    def scan(batches):
        from pyspark import TaskContext

        n0, s0 = offsets.value.get(TaskContext.get().partitionId(), (0, 0))
        for pdf in batches:
            k = len(pdf)
            if k == 0:
                continue
            run = np.cumsum(pdf["_units"].to_numpy(dtype=np.int64)) + s0
            pdf[rank_name] = np.arange(n0 + 1, n0 + 1 + k, dtype=np.int64)
            pdf["_run_units"] = run
            n0 += k
            s0 = int(run[-1])
            yield pdf

    scanned = staged.mapInPandas(scan, out_schema)
    dec = T.DecimalType(38, scale)
    return scanned.withColumn(total_name, (F.col("_run_units").cast(dec) / F.lit(units)).cast(dec)) \
        .drop("_units", "_run_units")


def sequence_in_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
                       previous_of: str, seq_name: str = "seq", prev_name: str = "previous") -> DataFrame:
    """Row number within ``group`` in ``order`` and the previous row's ``previous_of``.

    ``bucket`` must be non-decreasing in ``order`` within a group (a coarser
    version of the first order column).
    """
    b = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    local = (b.withColumn("_local", F.row_number().over(local_w))
             .withColumn("_local_prev", F.lag(previous_of).over(local_w)))
    last_key = F.struct(*[F.col(c) for c in order])
    summary = b.groupBy(*group, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(previous_of), last_key).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    summary = summary.select(
        *group, "_bucket",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_carry"))
    joined = local.join(summary, [*group, "_bucket"], "inner")
    return (joined
            .withColumn(seq_name, (F.col("_offset") + F.col("_local")).cast("int"))
            .withColumn(prev_name, F.when(F.col("_local") > 1, F.col("_local_prev")).otherwise(F.col("_carry")))
            .drop("_bucket", "_local", "_local_prev", "_offset", "_carry"))


def percentiles_in_groups(df: DataFrame, group: Sequence[str], value: str, bucket: Column,
                          fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, linear between order statistics.

    ``fractions`` maps output columns to fractions. Equal values are counted
    first; ``bucket`` must not fall as ``value`` rises and splits a group's
    distinct values over tasks. NULL values are left out; a NULL in ``group``
    is a group of its own.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_bucket", bucket))
    across = Window.partitionBy(*group)
    totals = counts.groupBy(*group, "_bucket").agg(F.sum("_n").alias("_in")).select(
        *[F.col(c).alias(f"_{c}") for c in [*group, "_bucket"]],
        (F.sum("_in").over(across.orderBy("_bucket")) - F.col("_in")).alias("_before"),
        F.sum("_in").over(across).alias("_all"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "_bucket"]])
    local = Window.partitionBy(*group, "_bucket").orderBy(value)
    placed = counts.withColumn("_upto", F.sum("_n").over(local)).join(totals, same)
    end = F.col("_before") + F.col("_upto")

    def at(rank: Column) -> Column:
        return F.max(F.when((end - F.col("_n") <= rank) & (rank < end), F.col(value)))

    place = {name: F.lit(f) * (F.col("_all") - 1) for name, f in fractions.items()}
    found = placed.groupBy(*group).agg(
        *[at(F.floor(p)).alias(f"_lo_{n}") for n, p in place.items()],
        *[at(F.ceil(p)).alias(f"_hi_{n}") for n, p in place.items()], F.max("_all").alias("_all"))
    return found.select(*group, *[
        F.when(F.col(f"_lo_{n}") == F.col(f"_hi_{n}"), F.col(f"_lo_{n}").cast("double"))
        .otherwise((F.ceil(p) - p) * F.col(f"_lo_{n}") + (p - F.floor(p)) * F.col(f"_hi_{n}")).alias(n)
        for n, p in place.items()])


def exclusive_running_max(df: DataFrame, group: Sequence[str], order: str, bucket: Column,
                          value: str, out: str = "running_max") -> DataFrame:
    """Greatest ``value`` among earlier rows of the group (NULL for the first row).

    Buckets must be non-decreasing in ``order``; they split long groups.
    """
    b = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*group, "_bucket").orderBy(order)
    local = b.withColumn("_local_max", F.max(value).over(local_w.rowsBetween(Window.unboundedPreceding, -1)))
    summary = b.groupBy(*group, "_bucket").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    summary = summary.select(*group, "_bucket",
                             F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = local.join(summary, [*group, "_bucket"], "inner")
    return (joined.withColumn(out, F.greatest(F.col("_local_max"), F.col("_carry")))
            .drop("_bucket", "_local_max", "_carry"))
