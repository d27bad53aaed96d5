"""Keep a table equal to the current result of a streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.sources.lake import VersionedTable


def start_update_sink(updates: DataFrame, table: VersionedTable, key: str, checkpoint: str, buckets: int = 256,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Write each changed group of ``updates`` over its earlier row in ``table``.

    The table's schema has a column ``batch_id``, which this fills. Rows hold whole results, not
    increments, and the table knows its last batch, so a batch repeated after a failure changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_latest(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), key, ["batch_id"], buckets, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
