"""Each order as one complete document, for search and customer service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.plans.feed import feed_orders, status_entries, status_timeline

#: A missing value is written as null, and times keep their microseconds.
JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def order_documents(orders: DataFrame, feed: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order with its buyer's place, its ``lines`` and its status ``history``.

    Lines and history are gathered per order before they meet it, so each order row moves once.
    """
    line = F.struct("item_sequence", "product_id", F.col("product_category_name_english").alias("category"), "seller_id", "seller_state", "price", "freight_value")
    bought = (lines.join(products.select("product_id", "product_category_name_english"), "product_id", "left")
              .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
              .groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("lines")))
    entries = F.transform(status_entries("line"), lambda s: F.struct(s.order_status.alias("order_status"), s.entered_at.alias("entered_at")))
    history = feed_orders(feed).groupBy("order_id").agg(status_timeline().alias("line")).select("order_id", entries.alias("history"))
    return (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left")
            .join(bought, "order_id", "left").join(history, "order_id", "left")
            .select("order_id", "order_status", "order_purchase_timestamp", "customer_city", "customer_state",
                    F.coalesce("lines", F.array().cast(bought.schema["lines"].dataType)).alias("lines"), "history"))


def export(spark: SparkSession, documents: DataFrame, target: str) -> DataFrame:
    """Write one JSON document per row, one to a line, to a new folder ``target`` and read them back."""
    documents.write.options(**JSON).json(target)
    return spark.read.schema(documents.schema).options(**JSON).json(target)
