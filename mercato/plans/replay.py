"""Replay the order and line extracts as keyed JSON messages on two topics.

Orders go out in purchase-time order, each directly followed by its lines;
``seq`` numbers the sends 1..N. The order is a global sort, written once and numbered
by the row counts of its partitions (no single-task window), and lines reach their order through
a join on order_id instead of a per-order lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from mercato.functions.timeparse import parse_strict_time
from mercato.operators.surrogate import with_dense_id
from mercato.session import cut_lineage

ORDERS_TOPIC = "shop.orders"
ITEMS_TOPIC = "shop.order_items"


def iso_utc(ts: Column) -> Column:
    """An instant as ISO 8601 text in UTC with a +00:00 offset."""
    wall = F.convert_timezone(None, F.lit("UTC"), ts)
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))


def _payload(df: DataFrame, run_time: Column, source: str) -> Column:
    fields = [F.col(c).cast("string").alias(c) for c in df.columns if not c.startswith("_")]
    fields += [iso_utc(run_time).alias("ingestion_timestamp"), F.lit(source).alias("source")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def order_messages(orders: DataFrame, lines: DataFrame, run_time: Column | None = None,
                   source: str = "replay", stable: bool = True) -> DataFrame:
    """(topic, key, value, seq) for every order row and, after it, each of its lines.

    Lines whose order is in no order row are not sent; lines repeat once per
    matching order row. ``stable`` says both inputs are plain scans.
    """
    run_time = run_time if run_time is not None else F.current_timestamp()
    o = with_dense_id(orders, "_row", stable=stable)
    o = o.withColumn("_t", parse_strict_time(F.col("order_purchase_timestamp")))
    l = with_dense_id(lines, "_line", stable=stable)
    key = F.when(F.col("order_id") != "", F.col("order_id"))
    order_msgs = o.select(
        F.lit(ORDERS_TOPIC).alias("topic"), key.alias("key"), _payload(orders, run_time, source).alias("value"),
        "_t", "_row", F.lit(0).cast("long").alias("_line"))
    parents = o.select(F.col("order_id").alias("_oid"), "_t", "_row").where(F.col("_oid").isNotNull())
    joined = l.join(parents, l.order_id == parents._oid, "inner")
    line_msgs = joined.select(
        F.lit(ITEMS_TOPIC).alias("topic"), key.alias("key"), _payload(lines, run_time, source).alias("value"),
        "_t", "_row", "_line")
    in_order = order_msgs.unionByName(line_msgs).orderBy(F.col("_t").asc_nulls_last(), "_row", "_line")
    return with_dense_id(cut_lineage(in_order), "seq").select("topic", "key", "value", "seq")


def publish(messages: DataFrame, fmt: str = "kafka", target: str | None = None, options: dict | None = None) -> None:
    """Send messages to their topics (``topic`` column), keyed by order id.

    ``fmt='kafka'`` writes through Spark's Kafka sink (``target`` is the
    bootstrap servers); any file format writes the same columns under
    ``target``, one folder per topic.
    """
    out = messages.select("topic", F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"), "seq")
    if fmt == "kafka":
        w = out.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", target)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    out.write.partitionBy("topic").format(fmt).save(target)
