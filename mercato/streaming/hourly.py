"""Records, distinct orders and bad payloads per hour of producer time, from the stream.

Each micro-batch lands its records already counted per hour and order, once, as a part of a table that
remembers its last batch. Those counts add up and name each order, so the figures of an hour are exact however
late a record arrives, and the stream itself keeps no state that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.payload import with_payload_order_id
from mercato.sources.lake import VersionedTable

COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("order_id", T.StringType()),
                       T.StructField("records", T.LongType())])


def hourly_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, COUNTS)


def orders_in_hours(records: DataFrame) -> DataFrame:
    """Records per hour and payload order id; those without one share a row with a NULL id."""
    slim = records.select(F.window("timestamp", "1 hour").start.alias("window_start"), "value")
    return (with_payload_order_id(slim, F.col("value").cast("string")).groupBy("window_start", "order_id")
            .agg(F.count(F.lit(1)).alias("records")))


def start_hourly_counts(records: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land the counts of every micro-batch until stopped, or until the input is exhausted."""
    def land(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(orders_in_hours(batch), batch_id)

    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts(table: VersionedTable) -> DataFrame:
    """Current figures per hour."""
    return (table.read().groupBy("window_start")
            .agg(F.sum("records").alias("records"), F.countDistinct("order_id").alias("orders"),
                 F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("records"))), F.lit(0)).alias("bad_payloads"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "records", "orders", "bad_payloads"))
