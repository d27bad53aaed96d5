"""Raw extracts before they are loaded: what their columns hold, and whether they agree with the live feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercato.functions.timeparse import parse_event_time
from mercato.schemas import MILESTONES

WHITE_SPACE = " \t\n\x0b\f\r"


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column of text: rows, missing and distinct values, range and greatest length.

    NULL and empty text both count as missing. Equal values are counted before
    anything else, so a value that fills a column is one row per task.
    """
    def long(name: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit("")).alias("value")) for c in df.columns]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))

    counted = (reduce(DataFrame.unionByName, [long(*t) for t in tables.items()])
               .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    found = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max(F.char_length("value")).alias("max_length"))
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return names.join(found, ["table_name", "column_name"], "left").fillna(0, ["rows", "missing", "distinct_values"])


def order_source_reconciliation(order_extract: DataFrame, silver: DataFrame) -> DataFrame:
    """Orders that the extract or the feed lacks, and the fields on which they disagree.

    A field differs when none of the order's extract rows agrees with the clean
    order. Two NULLs agree. Case and surrounding white space of a status do not count.
    """
    def status(c: str) -> Column:
        return F.lower(F.btrim(F.col(c), F.lit(WHITE_SPACE))).alias(c)

    fields = ["customer_id", "order_status", *MILESTONES]
    extract = order_extract.select("order_id", F.struct(
        "customer_id", status("order_status"), *[parse_event_time(F.col(c)).alias(c) for c in MILESTONES]).alias("extract"))
    feed = silver.select("order_id", F.struct("customer_id", status("order_status"), *MILESTONES).alias("feed"))
    compared = extract.join(feed, "order_id", "full").groupBy("order_id").agg(
        F.count("extract").alias("extract_rows"), F.count("feed").alias("feed_rows"),
        *[F.bool_or(F.col(f"extract.{c}").eqNullSafe(F.col(f"feed.{c}"))).alias(c) for c in fields])
    difference = (F.when(F.col("extract_rows") == 0, F.array(F.lit("not_in_extract")))
                  .when(F.col("feed_rows") == 0, F.array(F.lit("not_in_feed")))
                  .otherwise(F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in fields]))))
    return compared.select("order_id", F.explode(difference).alias("difference"), "extract_rows")
