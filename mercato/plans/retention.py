"""Remove people who stopped buying from the raw tables and everything built on them.

A person's ids are gathered first: theirs, those of their customer rows, and those of their orders, from the
feed's payloads as well as from the order extract. Then each raw table is written without the rows that hold one of
them. The clean table and the star tables are rebuilt from what is left, so no later refresh brings anyone back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.functions.payload import decode_utf8
from mercato.plans.feed import RECORD_ID, parsed_status_records
from mercato.plans.warehouse_inputs import Warehouse
from mercato.session import cut_lineage
from mercato.sources.tables import read_snapshots, table_path

#: Id columns of the raw tables.
RAW_IDS = {
    "order_extract": ["order_id", "customer_id"],
    "order_line_extract": ["order_id"],
    "customer_extract": ["customer_id", "customer_unique_id"],
    "customer_snapshots": ["customer_id", "customer_unique_id"],
}
REBUILT = {"silver_orders": "silver", "dim_customer": "dim_customer", "fact_orders": "fact_orders", "fact_order_items": "fact_order_items"}


def expired_ids(w: Warehouse, cut: str) -> dict[str, DataFrame]:
    """Per kind of id (named as its column) the ids of people whose latest purchase is before ``cut`` (UTC)."""
    people = w.dim_customer.select("customer_id", "customer_unique_id")
    latest = (w.silver.join(people, "customer_id").groupBy("customer_unique_id").agg(F.max("order_purchase_timestamp").alias("latest")))
    gone = cut_lineage(latest.where(F.col("latest") < F.lit(f"{cut}+00:00").cast("timestamp")).select("customer_unique_id"))
    customers = cut_lineage(people.join(gone, "customer_unique_id", "left_semi").select("customer_id").distinct())
    owned = parsed_status_records(w.feed).select("order_id", "customer_id").union(w.order_extract.select("order_id", "customer_id"))
    orders = owned.where(F.col("order_id").isNotNull()).join(customers, "customer_id", "left_semi").select("order_id").distinct()
    return {"customer_unique_id": gone, "customer_id": customers, "order_id": cut_lineage(orders)}


def without(rows: DataFrame, columns: list[str], ids: dict[str, DataFrame]) -> DataFrame:
    """``rows`` that hold none of the ``ids`` in the id columns of the same name."""
    return reduce(lambda kept, column: kept.join(ids[column], column, "left_anti"), columns, rows).select(*rows.columns)


def orders_without(orders: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Order rows of no expired order or customer. An order beside an expired customer has expired itself, so only rows without an order need their customer looked up."""
    named = F.col("order_id").isNotNull()
    return without(orders.where(named), ["order_id"], ids).union(without(orders.where(~named), ["customer_id"], ids))


def feed_without(feed: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Feed records of no expired order or customer, with expired order ids blanked in the keys of those that stay.

    The payload says whose record it is; the message key does where the payload names no order. Most keys repeat the
    payload's order: these records move once, to meet the expired orders. The others also meet customers and keys.
    """
    columns = feed.columns
    rows = feed.select(*RECORD_ID, "timestamp", "value", decode_utf8(F.col("key")).alias("_key"), F.struct(*columns).alias("_row"))
    parsed = parsed_status_records(rows, carry=["_key", "_row"])
    usual = F.coalesce(F.col("order_id") == F.col("_key"), F.lit(False))
    plain = without(parsed.where(usual).select("order_id", "_row"), ["order_id"], ids).select("_row.*")
    kept = without(parsed.where(~usual).withColumn("order_id", F.coalesce("order_id", "_key")), ["order_id", "customer_id"], ids)
    blank = ids["order_id"].select(F.col("order_id").alias("_key"), F.lit(True).alias("_blank"))
    key = F.when(F.col("_blank").isNull(), F.col("_row.key")).alias("key")
    return plain.union(kept.join(blank, "_key", "left").select(*(key if c == "key" else F.col(f"_row.{c}").alias(c) for c in columns)))


def forget_inactive_people(spark: SparkSession, folder: str, target: str, cut: str) -> DataFrame:
    """Write all tables of ``folder`` without the people who last bought before ``cut`` to the new folder ``target``.

    ``target`` has the layout of a data folder, so every job runs on it. The tables in ``folder`` stay as they
    are: remove them once readers have moved. Returns the row counts of each table.
    """
    w = Warehouse(spark, folder)
    w.keep_latest()
    ids = expired_ids(w, cut)
    raw = {"order_feed": w.feed, "customer_snapshots": read_snapshots(spark, folder)} | {n: w.extract(n) for n in RAW_IDS if n != "customer_snapshots"}
    special = {"order_feed": feed_without, "order_extract": orders_without}
    for name, rows in raw.items():
        (special[name](rows, ids) if name in special else without(rows, RAW_IDS[name], ids)).write.parquet(table_path(target, name))
    left = Warehouse(spark, target)
    left.keep_latest()
    for name, built in REBUILT.items():
        getattr(left, built).write.parquet(table_path(target, name))
    before = raw | {name: getattr(w, built) for name, built in REBUILT.items()}
    counts = [(name, rows.count(), spark.read.parquet(table_path(target, name)).count()) for name, rows in before.items()]
    return spark.createDataFrame([(name, n, n - kept, kept) for name, n, kept in counts], "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
