"""Silver: parse raw order payloads and keep each order's latest record.

Order of steps matters and is kept on purpose: the latest record per order is
chosen first, and only then are orders without a customer dropped, so an order
whose latest record lacks a customer disappears even if an older record had one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from mercato.functions.payload import clean_payload_fields, parse_order_payload, payload_reject_reason, raw_payload_struct
from mercato.functions.timeparse import parse_event_time
from mercato.operators.dedup import latest_per_key
from mercato.schemas import MILESTONES, ORDER_FIELDS, SILVER, SILVER_COLUMNS

# Record position that decides which record of an order is the latest.
RECORD_ORDER = ["kafka_timestamp", "partition", "offset"]
_STORED = T.StructType([*SILVER.fields, T.StructField("status_text", T.StringType())])


def parse_orders(bronze: DataFrame) -> DataFrame:
    """One row per raw record: payload fields typed, plus the record's position.

    ``order_id`` comes from the payload, not the message key.
    """
    position = ["kafka_timestamp", "ingestion_timestamp", "partition", "offset"]
    # Each payload is parsed once. The parsed struct leaves through a generator
    # (``inline`` of a one-element array): filters on its fields, such as the
    # key filter before deduplication, cannot be pushed below a generator, so
    # Catalyst does not copy the JSON parse into them.
    parsed = F.struct(raw_payload_struct(F.col("raw_payload"), ORDER_FIELDS).alias("_p"),
                      *[F.col(c) for c in position])
    staged = bronze.select(F.inline(F.array(parsed)))
    cleaned = staged.select(*clean_payload_fields(F.col("_p"), ORDER_FIELDS), *position)
    return cleaned.select(
        "order_id", "customer_id", "order_status",
        *[parse_event_time(F.col(c)).alias(c) for c in MILESTONES],
        *position,
    )


def latest_orders(parsed: DataFrame) -> DataFrame:
    """The latest record of each order id, before any customer filter."""
    keyed = parsed.where(F.col("order_id").isNotNull())
    return latest_per_key(keyed, ["order_id"], RECORD_ORDER)


def clean_orders(latest: DataFrame) -> DataFrame:
    """The clean order table: latest records that name a customer."""
    return latest.where(F.col("customer_id").isNotNull()).withColumn("layer", F.lit("silver")).select(*SILVER_COLUMNS)


def silver_orders(bronze: DataFrame) -> DataFrame:
    """The clean order table from raw records: one row per order id that has a customer."""
    return clean_orders(latest_orders(parse_orders(bronze)))


def by_status(silver: DataFrame) -> DataFrame:
    """The clean table made ready for one folder per order_status.

    ``status_text`` tells an empty status from a missing one: they share a folder.
    A ``rebalance`` on the partition column keeps files per status few and
    large without a full sort.
    """
    return silver.withColumn("status_text", F.col("order_status")).hint("rebalance", "order_status")


def write_silver(silver: DataFrame, path: str) -> None:
    """Write the clean table to a new folder, one folder per order_status in it."""
    by_status(silver).write.partitionBy("order_status").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean table back; order_status comes from the folder names."""
    stored = spark.read.schema(_STORED).parquet(path)
    return stored.withColumn("order_status", F.coalesce("order_status", "status_text")).select(*SILVER_COLUMNS)


def parse_rejects(bronze: DataFrame) -> DataFrame:
    """Raw records whose payload yields no order, with the reason."""
    p = parse_order_payload(F.col("raw_payload"))
    reason = payload_reject_reason(F.col("raw_payload"), p.getField("order_id"))
    return (bronze.select("topic", "partition", "offset", "kafka_timestamp", "raw_payload",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
