"""Drop repeated records from the stream before landing them.

A landed copy of a record carries the same (topic, partition, offset); a
producer retry carries a new offset but the same payload and producer time.
Both agree in topic, key, payload and producer time, so each micro-batch is
compared with the landed rows of its own span of producer times. A distinct record
is landed however late it arrives, and no state has to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.plans.bronze import to_bronze
from mercato.session import cut_lineage
from mercato.sources.lake import VersionedTable

IDENTITY = ["topic", "order_id", "raw_payload", "kafka_timestamp"]


def new_records(batch: DataFrame, landed: DataFrame) -> DataFrame:
    """One row of each record in ``batch`` that ``landed`` does not hold yet."""
    first, last = batch.agg(F.min("kafka_timestamp"), F.max("kafka_timestamp")).first()
    if first is not None:
        landed = landed.where(F.col("kafka_timestamp").between(first, last) | F.col("kafka_timestamp").isNull())
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"l.{c}")) for c in IDENTITY]
    return batch.dropDuplicates(IDENTITY).alias("b").join(landed.select(*IDENTITY).alias("l"), same, "left_anti")


def start_dedup_ingest(records: DataFrame, table: VersionedTable, checkpoint: str,
                       source_system: str = "replay", available_now: bool = False) -> StreamingQuery:
    def land(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(new_records(cut_lineage(batch), table.read()), batch_id)

    writer = to_bronze(records, source_system).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
