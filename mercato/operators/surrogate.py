"""Dense surrogate keys 1..N without a single-task global sort.

Like ``zipWithIndex``: one cheap job counts the rows of each input partition
(the counts, one per partition, are the only thing that reaches the driver);
each row then gets its partition's offset plus its position in the partition.
This needs the input's partitioning and row order to be reproducible, which
holds for a file scan with row-wise projections. For any other input pass
``stable=False`` to cut the lineage with a reliable checkpoint first.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, functions as F

from mercato.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id: partition index in the upper bits


def with_dense_id(df: DataFrame, name: str = "id", stable: bool = True) -> DataFrame:
    if not stable:
        df = cut_lineage(df)
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy(part.alias("p")).count().collect()
    )
    if not counts:
        return df.withColumn(name, F.lit(None).cast("bigint")).select(name, *df.columns)
    starts = [0] + list(accumulate(c for _, c in counts))[:-1]
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per input partition; Spark broadcasts it while it is small.
    table = df.sparkSession.createDataFrame(
        [(int(p), int(s)) for (p, _), s in zip(counts, starts)], "_p long, _start long")
    joined = tagged.withColumn("_p", part).join(table, "_p")
    ids = (F.col("_start") + position + F.lit(1)).cast("bigint")
    return joined.withColumn(name, ids).select(name, *df.columns)
