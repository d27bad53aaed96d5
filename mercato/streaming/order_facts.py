"""The order fact, kept current from two streams: order messages and order lines.

Both streams are laid out alike and aggregated together by order id. The state of an order is its
latest record and the totals of its lines, whichever came first; a line waits there as long as its order takes.
Spark keeps that state in the query's checkpoint together with the positions read in both streams, so a restart
neither loses nor repeats a line. Late records and lines find their order however old it is, so
state is kept for every order: on a large shop use the RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.money import read_money
from mercato.plans.bronze import to_bronze
from mercato.plans.silver import RECORD_ORDER, parse_orders
from mercato.schemas import MONEY, STAR_COLUMNS
from mercato.sources.lake import VersionedTable
from mercato.streaming.updates import start_update_sink

FACT_COLUMNS = [column.split()[0] for column in STAR_COLUMNS["fact_orders"].split(", ")]


def current_order_facts(records: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order id with a record so far: the fields of its latest one and the totals of its lines.

    ``records`` is the order topic, ``lines`` the line extract; both may be streams. An order
    whose latest record has no customer keeps its row, with ``customer_id`` NULL.
    """
    parsed = parse_orders(to_bronze(records))
    fields = [c for c in parsed.columns if c not in ("order_id", *RECORD_ORDER)]
    orders = parsed.select("order_id", F.struct(*RECORD_ORDER, *fields).alias("record"), F.lit(None).cast(MONEY).alias("price"),
                           F.lit(None).cast(MONEY).alias("freight"), F.lit(False).alias("is_line"))
    priced = lines.select("order_id", F.lit(None).cast(orders.schema["record"].dataType).alias("record"), read_money(F.col("price")).alias("price"),
                          read_money(F.col("freight_value")).alias("freight"), F.lit(True).alias("is_line"))
    state = (orders.union(priced).where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.max("record").alias("record"), F.count_if("is_line").alias("n"), F.sum("price").alias("amount"), F.sum("freight").alias("freight")))
    totals = [F.when(F.col("n") > 0, F.col("n")).cast("int").alias("total_items"), F.col("amount").cast(MONEY).alias("total_amount"),
              F.col("freight").cast(MONEY).alias("total_freight"), F.current_timestamp().alias("created_at")]
    rows = state.where(F.col("record").isNotNull()).select("order_id", *(F.col(f"record.{c}").alias(c) for c in fields), *totals)
    return rows.select(*FACT_COLUMNS)


def fact_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, T.StructType.fromDDL(STAR_COLUMNS["fact_orders"] + ", batch_id bigint"))


def start_order_facts(records: DataFrame, lines: DataFrame, table: VersionedTable, checkpoint: str, buckets: int = 256,
                      available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Keep ``table`` current from both streams until stopped, or until their input is exhausted."""
    return start_update_sink(current_order_facts(records, lines), table, "order_id", checkpoint, buckets, available_now, processing_time)


def order_facts(table: VersionedTable) -> DataFrame:
    """The order fact as of the last batch: orders whose latest record names a customer."""
    return table.read().where(F.col("customer_id").isNotNull()).select(*FACT_COLUMNS)
