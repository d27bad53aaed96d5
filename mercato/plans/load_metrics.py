"""Quality figures of every load of an extract, kept so that loads can be combined without reading them again.

For each load and column the stored row holds exact counts and a sketch of the distinct values. Sketches
merge, so the distinct values of all loads so far come from the stored rows alone. They are estimates with a standard
error below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

SKETCH_SIZE = 14
STORED = "extracted_at timestamp, column_name string, rows bigint, missing bigint, sketch binary"


def measure(loads: DataFrame, columns: list[str], taken: str) -> DataFrame:
    """One row per load (``taken``) and column, from one pass over the rows."""
    figures = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(c).isNull()).alias("missing"),
                        F.hll_sketch_agg(c, SKETCH_SIZE).alias("sketch")) for c in columns]
    return loads.groupBy(F.col(taken).alias("extracted_at")).agg(F.array(*figures).alias("_figures")).select("extracted_at", F.inline("_figures"))


def record_new_loads(spark: SparkSession, loads: DataFrame, columns: list[str], taken: str, target: str) -> None:
    """Add the figures of the loads that are later than all recorded in ``target``; only their rows are read."""
    spark.createDataFrame([], STORED).write.mode("ignore").parquet(target)  # only where nothing is recorded yet
    last = spark.read.schema(STORED).parquet(target).agg(F.max("extracted_at")).first()[0]
    if last is not None:
        loads = loads.where(F.col(taken) > F.lit(last))
    measure(loads, columns, taken).coalesce(1).write.mode("append").parquet(target)


def metric_history(spark: SparkSession, target: str) -> DataFrame:
    """Per load and column: rows, missing and distinct values, and the distinct values of all loads up to it."""
    so_far = Window.partitionBy("column_name").orderBy("extracted_at")
    return spark.read.schema(STORED).parquet(target).select(
        "extracted_at", "column_name", "rows", "missing", F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_to_date"))
