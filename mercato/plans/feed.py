"""The order topic's records: offsets, lateness, status history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from mercato.functions.payload import MISSING_TOKENS, clean_payload_fields, raw_payload_struct
from mercato.operators.dedup import latest_per_key
from mercato.operators.scan import exclusive_running_max
from mercato.functions.timeparse import parse_event_time
from mercato.schemas import ORDER_PAYLOAD

RECORD_ID = ["topic", "partition", "offset"]
_STATUS_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in ["order_id", "customer_id", "order_status"]])


def feed_partition_offsets(feed: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps and repeated offsets."""
    per_offset = feed.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    g = per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if(F.col("_n") > 1).alias("repeated_offsets"),
        F.min("_first").alias("first_timestamp"), F.max("_last").alias("last_timestamp"))
    return g.select("topic", "partition", "records", "distinct_offsets", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
                    "repeated_offsets", "first_timestamp", "last_timestamp")


def feed_late_messages(feed: DataFrame, lateness_seconds: float = 3600.0, bucket_size: int = 1 << 16) -> DataFrame:
    """Records whose time lies more than ``lateness`` behind the partition's high water.

    High water is the greatest time among records with a smaller offset in the
    same partition. Offsets are cut into ranges so a long partition is scanned
    by many tasks.
    """
    once = feed.select(*RECORD_ID, "timestamp").dropDuplicates(RECORD_ID)
    scanned = exclusive_running_max(once, ["topic", "partition"], "offset",
                                    F.floor(F.col("offset") / F.lit(bucket_size)), "timestamp", "high_water")
    lag = (F.unix_micros(F.col("high_water")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (scanned.where(lag > F.lit(lateness_seconds))
            .select("topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
                    "high_water", lag.alias("lag_seconds")))


def parsed_status_records(feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every record's position with the order id, customer and status of its payload; copies of one record stay.

    ``carry`` names further columns to keep.

    Payloads are parsed where they are read, so only short fields are ever shuffled.
    The parsed struct leaves through a generator, which keeps filters from repeating the parse.
    """
    parsed = F.struct(*RECORD_ID, *carry, F.col("timestamp").alias("kafka_timestamp"),
                      raw_payload_struct(F.col("value").cast("string"), _STATUS_FIELDS).alias("_p"))
    return (feed.select(F.inline(F.array(parsed)))
            .select(*RECORD_ID, *carry, "kafka_timestamp", *clean_payload_fields(F.col("_p"), _STATUS_FIELDS)))


def feed_orders(feed: DataFrame) -> DataFrame:
    """The parsed records that name an order."""
    return parsed_status_records(feed).where(F.col("order_id").isNotNull())


def status_timeline() -> Column:
    """Aggregate: an order's records in order, landed copies once (rows of :func:`parsed_status_records`)."""
    point = F.struct("kafka_timestamp", "partition", "offset", "topic", "order_status")
    return F.sort_array(F.collect_set(F.when(F.col("order_id").isNotNull(), point)))


def status_entries(timeline: str) -> Column:
    """Of a timeline column: each status the order entered (``order_status``, ``entered_at``) and left (``left_at``)."""
    entered = f"filter({timeline}, (x, i) -> i = 0 OR NOT x.order_status <=> get({timeline}, i - 1).order_status)"
    return F.expr(f"zip_with({entered}, slice({entered}, 2, size({timeline})), "
                  "(x, y) -> struct(x.order_status AS order_status, x.kafka_timestamp AS entered_at, y.kafka_timestamp AS left_at))")


def feed_schema_drift(feed: DataFrame) -> DataFrame:
    """Fields of the payloads by kind of value: unknown to the order schema, missing from all payloads, or changed in kind.

    Every payload is parsed once, into its fields whatever they are.
    """
    payload = F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")), "array<map<string, variant>>", {"allowNonNumericNumbers": "true"})

    def kind(value: Column) -> Column:
        name = F.schema_of_variant(value)
        return (F.when((name == "VOID") | (name.isin("STRING", "DOUBLE") & value.cast("string").isin(MISSING_TOKENS)), "missing").when(name == "STRING", "text")
                .when(name == "BOOLEAN", "boolean").when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "list").otherwise("number"))

    fields = F.transform(F.map_entries(F.get("payload", F.lit(0))), lambda e: F.struct(e.key.alias("field"), kind(e.value).alias("value_kind")))
    found = (feed.select("timestamp", payload.alias("payload")).where(F.size("payload") == 1)
             .select("timestamp", F.inline(F.array_distinct(fields))).groupBy("field", "value_kind")
             .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    declared = feed.sparkSession.createDataFrame([(name,) for name in ORDER_PAYLOAD.names], "field string")
    absent = declared.join(found, "field", "left_anti").select("field", F.lit("absent").alias("value_kind"), F.lit(0).cast("long").alias("records"),
                                                                F.lit(None).cast("timestamp").alias("first_seen"), F.lit(None).cast("timestamp").alias("last_seen"))
    return found.unionByName(absent).select("field", "value_kind", F.col("field").isin(ORDER_PAYLOAD.names).alias("declared"), "records", "first_seen", "last_seen")


def order_status_transitions(feed: DataFrame) -> DataFrame:
    """Status changes between consecutive records of each order (first record from NULL)."""
    rec = feed_orders(feed).dropDuplicates(RECORD_ID)
    w =Window.partitionBy("order_id").orderBy("kafka_timestamp", "partition", "offset")
    prev = F.lag("order_status").over(w)
    first = F.row_number().over(w) == 1
    steps = rec.select("order_id", "order_status", prev.alias("from_status"), first.alias("_first"))
    changed = steps.where(F.col("_first") | ~F.col("from_status").eqNullSafe(F.col("order_status")))
    return (changed.groupBy("from_status", F.col("order_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")))


def order_status_as_of(feed: DataFrame, as_of: str = "2022-06-30 00:00:00") -> DataFrame:
    """Each order's status, customer and record time as of ``as_of`` (UTC)."""
    cutoff = parse_event_time(F.lit(as_of))
    rec = feed_orders(feed.where(F.col("timestamp") <= cutoff))
    latest = latest_per_key(rec, ["order_id"], ["kafka_timestamp", "partition", "offset"])
    return latest.select("order_id", "order_status", "customer_id", "kafka_timestamp")
