"""Alerts on orders that wait too long in one status, kept right as late records arrive.

The state of an order is its timeline: position and status of each of its records, landed copies once.
A late record can split, shorten or end a stay, so stays are derived anew from the timeline whenever it changes,
and an alert that no longer holds is gone with the next batch. Open stays age with the clock
of the feed, its greatest record time, which includes records that belong to no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.plans.feed import parsed_status_records, status_entries, status_timeline
from mercato.sources.lake import VersionedTable
from mercato.streaming.updates import start_update_sink

WAITING = ["created", "approved", "invoiced", "processing", "shipped"]
LIMIT_DAYS = 7.0
STAYS = ("order_id string, stays array<struct<order_status: string, entered_at: timestamp, left_at: timestamp>>, "
         "last_record timestamp, batch_id bigint")


def waiting_stays(records: DataFrame) -> DataFrame:
    """Per order its stays in a waiting status, and the time of its last record.

    Records without an order id share one row without stays, which keeps their time for the clock.
    """
    lines = parsed_status_records(records).groupBy("order_id").agg(status_timeline().alias("line"), F.max("kafka_timestamp").alias("last_record"))
    return lines.select("order_id", F.filter(status_entries("line"), lambda s: s.order_status.isin(WAITING)).alias("stays"), "last_record")


def stays_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, T.StructType.fromDDL(STAYS))


def start_stall_watch(records: DataFrame, table: VersionedTable, checkpoint: str, buckets: int = 256,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep every order's stays current; :func:`stalled_orders` gives the alerts after each batch."""
    return start_update_sink(waiting_stays(records), table, "order_id", checkpoint, buckets, available_now, processing_time)


def stalled_orders(table: VersionedTable, limit_days: float = LIMIT_DAYS) -> DataFrame:
    """The alerts that hold now: stays longer than the limit, ended or not."""
    stored = table.read()
    clock = stored.agg(F.max("last_record")).first()[0]
    stays = stored.select("order_id", F.inline("stays"))
    micros = F.unix_micros(F.coalesce("left_at", F.lit(clock).cast("timestamp"))) - F.unix_micros("entered_at")
    return (stays.withColumn("waiting_hours", micros / F.lit(3.6e9)).where(micros > F.lit(int(limit_days * 86_400_000_000)))
            .select("order_id", "order_status", "entered_at", "left_at", "waiting_hours"))
