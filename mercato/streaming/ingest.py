"""Land the order topic in the raw (bronze) table, exactly once per record.

The stream reads the topic in Kafka record layout (Kafka itself, or landed
record files with the same columns), wraps each record with
:func:`mercato.plans.bronze.to_bronze`, and appends every micro-batch as one
part of a :class:`~mercato.sources.lake.VersionedTable`. The checkpoint holds
the consumed offsets; the table remembers the last batch it applied, so a
replayed batch after a failure is not landed twice and a restart with no new
input writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.plans.bronze import to_bronze
from mercato.schemas import BRONZE, TOPIC_RECORD
from mercato.sources.lake import VersionedTable


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "kafka", topic: str | None = None,
                      options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream with the declared record schema, from the earliest offset.

    ``fmt='kafka'`` subscribes to ``topic`` with ``source`` as the bootstrap
    servers; any file format reads landed record files under ``source``.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD.fields]
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*cols)
    reader = spark.readStream.schema(TOPIC_RECORD).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source).select(*cols)


def raw_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, BRONZE)


def start_bronze_ingest(records: DataFrame, table: VersionedTable, checkpoint: str,
                        source_system: str = "replay", available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the raw ingest; runs until stopped, or until input is exhausted."""
    bronze = to_bronze(records, source_system)

    def land(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(batch, batch_id)

    writer = bronze.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_bronze_ingest_until_exhausted(records: DataFrame, table: VersionedTable, checkpoint: str,
                                      source_system: str = "replay") -> None:
    q = start_bronze_ingest(records, table, checkpoint, source_system, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
