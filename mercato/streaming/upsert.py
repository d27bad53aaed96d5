"""Keep the clean order table current by merging new records by order id.

The merge state is the latest record per order *including* orders whose
latest record has no customer: such an order is absent from the clean table,
but its record position stays, so an older record arriving late cannot bring
it back. Every merge compares records on (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.plans.silver import RECORD_ORDER, latest_orders, parse_orders
from mercato.plans.bronze import to_bronze
from mercato.schemas import SILVER, SILVER_COLUMNS
from mercato.sources.lake import VersionedTable

STATE = T.StructType(SILVER.fields + [T.StructField("partition", T.IntegerType()),
                                      T.StructField("offset", T.LongType())])


def state_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, STATE)


def _latest_records(bronze: DataFrame) -> DataFrame:
    return latest_orders(parse_orders(bronze)).withColumn("layer", F.lit("silver")) \
        .select(*[f.name for f in STATE.fields])


def merge_records(table: VersionedTable, bronze: DataFrame, buckets: int = 256,
                  batch_id: int | None = None) -> bool:
    """Merge raw records into the clean-order state (upsert by order id).

    ``buckets`` fixes the table's hash layout: choose it so one bucket is a
    few hundred megabytes (table size / 256 MB); a merge rewrites only the
    buckets its records touch, one task per bucket.
    """
    return table.merge_latest(_latest_records(bronze), "order_id", RECORD_ORDER, buckets, batch_id)


def clean_orders(table: VersionedTable) -> DataFrame:
    """The clean order table: state rows whose latest record has a customer."""
    return table.read().where(F.col("customer_id").isNotNull()).select(*SILVER_COLUMNS)


def start_silver_upsert(records: DataFrame, table: VersionedTable, checkpoint: str, buckets: int = 256,
                        source_system: str = "replay", available_now: bool = False) -> StreamingQuery:
    """Stream records into the clean-order state, one idempotent merge per micro-batch."""
    bronze = to_bronze(records, source_system)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_records(table, batch, buckets, batch_id)

    writer = bronze.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
