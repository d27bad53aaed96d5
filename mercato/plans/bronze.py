"""Bronze: each topic record wrapped as text, nothing parsed or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from mercato.functions.payload import decode_utf8


def to_bronze(records: DataFrame, source_system: str = "replay", clock: Column | None = None) -> DataFrame:
    """Envelope of topic records; the same projection serves batch and stream.

    ``order_id`` is the message key as UTF-8 (the payload is not consulted);
    ``raw_payload`` is the value as UTF-8. ``clock`` stamps the landing time and
    defaults to the time the query runs.
    """
    landed = clock if clock is not None else F.current_timestamp()
    return records.select(
        decode_utf8(F.col("key")).alias("order_id"),
        decode_utf8(F.col("value")).alias("raw_payload"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("kafka_timestamp"),
        landed.cast("timestamp").alias("ingestion_timestamp"),
        F.lit(source_system).alias("source_system"),
    )
