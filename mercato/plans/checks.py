"""The warehouse's quality suite and contract checks on candidate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercato.operators import contracts, quality
from mercato.schemas import LENGTH_LIMITS, VALID_STATUSES


def expected_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.countDistinct("customer_id"))


def quality_suite(fact_orders: DataFrame, dim_customer: DataFrame, expected_order_count: float,
                  expected_customer_count: float) -> DataFrame:
    """The ten checks on the candidate order fact and customer dimension.

    Row-count bounds are 90% to 110% of the expected counts.
    """
    fo = quality.run_checks("fact_orders", fact_orders, [
        quality.not_null("order_id"), quality.not_null("customer_id"), quality.unique("order_id"),
        quality.in_set("order_status", VALID_STATUSES),
        quality.row_count(0.9 * expected_order_count, 1.1 * expected_order_count),
        quality.not_null("order_purchase_timestamp")])
    dc = quality.run_checks("dim_customer", dim_customer, [
        quality.not_null("customer_id"), quality.unique("customer_id"), quality.not_null("customer_state"),
        quality.row_count(0.9 * expected_customer_count, 1.1 * expected_customer_count)])
    return fo.unionByName(dc)


def foreign_key_violations(seen_orders: DataFrame, fact_orders: DataFrame, fact_items: DataFrame,
                           dim_product: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Star-schema child keys without a parent; for order ids the reason says whether the feed has them.

    ``seen_orders`` holds every order id of the feed once.
    """
    v = [
        contracts.foreign_key_violations(fact_items, "order_id", fact_orders, "order_id", "fact_order_items.order_id"),
        contracts.foreign_key_violations(fact_items, "product_id", dim_product, "product_id", "fact_order_items.product_id"),
        contracts.foreign_key_violations(fact_items, "seller_id", dim_seller, "seller_id", "fact_order_items.seller_id"),
        contracts.foreign_key_violations(fact_orders, "customer_id", dim_customer, "customer_id", "fact_orders.customer_id"),
    ]
    allv = v[0].unionByName(v[1]).unionByName(v[2]).unionByName(v[3])
    seen = seen_orders.select(F.col("order_id").alias("key_value"), F.lit(True).alias("_seen"))
    is_order = F.col("relation") == "fact_order_items.order_id"
    return (allv.join(seen, "key_value", "left")
            .select("relation", "key_value", "child_rows",
                    F.when(is_order & F.col("_seen").isNull(), F.lit("not_in_feed"))
                    .when(is_order, F.lit("dropped_from_clean")).alias("reason")))


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, limits in LENGTH_LIMITS.items():
        v = contracts.length_violations(name, tables[name], limits)
        out = v if out is None else out.unionByName(v)
    return out


EXTRACT_KEYS = {
    "order_extract": ["order_id"],
    "order_line_extract": ["order_id", "order_item_id"],
    "customer_extract": ["customer_id"],
    "product_extract": ["product_id"],
    "seller_extract": ["seller_id"],
    "category_translation": ["product_category_name"],
}


def extract_key_violations(extracts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, keys in EXTRACT_KEYS.items():
        v = contracts.key_violations(name, extracts[name], keys)
        out = v if out is None else out.unionByName(v)
    return out


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per star table and key value: rows whose primary key is NULL or repeated.

    One row per (table_name, key_value) with the rows holding it; a NULL
    key_value row counts NULL keys. Counts are partial aggregates per key, so a
    very frequent key never gathers in one task.
    """
    from mercato.schemas import PRIMARY_KEYS

    out = None
    for name, key in PRIMARY_KEYS.items():
        g = (tables[name].groupBy(F.col(key).cast("string").alias("key_value"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("key_value").isNull() | (F.col("rows") > 1))
             .select(F.lit(name).alias("table_name"), "key_value", "rows"))
        out = g if out is None else out.unionByName(g)
    return out
