"""A versioned (type 2) dimension from successive snapshots of an extract, and its use for past orders.

A version lasts while a key's attributes stay the same from snapshot to snapshot. It is closed at the time of the
first snapshot that has other attributes or lacks the key; a key that returns opens a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mercato.session import cut_lineage

CUSTOMER_DETAILS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def versions(snapshots: DataFrame, key: str, attrs: list[str], taken: str) -> DataFrame:
    """All versions of each ``key`` over snapshots taken at different times ``taken``.

    Among a key's rows in one snapshot the smallest on ``attrs`` counts. Rows move once, by key.
    """
    in_time = Window.orderBy(taken)  # one row per snapshot
    snaps = snapshots.select(taken).distinct().select(taken, F.row_number().over(in_time).alias("_n"), F.lead(taken).over(in_time).alias("_next"))
    first = Window.partitionBy(key, taken).orderBy(*(F.col(a).asc_nulls_first() for a in attrs))
    along = Window.partitionBy(key).orderBy("_n")
    same = F.struct(*attrs).eqNullSafe(F.lag(F.struct(*attrs)).over(along)) & (F.lag("_n").over(along) == F.col("_n") - 1)
    rows = (snapshots.join(F.broadcast(snaps), taken).repartition(key)
            .withColumn("_row", F.row_number().over(first)).where("_row = 1")
            .withColumn("_opens", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("_opens").over(along).cast("int")))
    found = rows.groupBy(key, "version", *attrs).agg(F.min(taken).alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"))
    return found.select(key, *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "version")


def customer_versions(snapshots: DataFrame) -> DataFrame:
    return versions(snapshots, "customer_id", CUSTOMER_DETAILS, "extracted_at")


def orders_with_version(orders: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the details known of its buyer at purchase; NULL where nothing was known yet.

    An order's own customer id is new with it, so the details are those last seen of the same person, under
    any id. Versions that open and close together are reduced to the one that counts before they meet the
    orders: a person has at most one row per pair of extract times, however many ids they use. These form one array
    per person, so orders join on equality alone and a very frequent buyer's orders can be split over tasks.
    """
    span = ["customer_unique_id", "valid_from", "valid_to"]
    detail = F.struct("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    known = history.groupBy(*span).agg(F.min(detail).alias("detail"))
    people = cut_lineage(known.groupBy("customer_unique_id").agg(F.collect_list(F.struct("valid_from", "valid_to", "detail")).alias("known")))
    bought = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    at = F.col("order_purchase_timestamp")
    valid = F.filter("known", lambda v: (v.valid_from <= at) & (v.valid_to.isNull() | (v.valid_to > at)))
    # The latest opened version; of these the smallest customer id.
    best = F.reduce(valid, F.get(valid, F.lit(0)), lambda a, b: F.when(
        (b.valid_from > a.valid_from) | ((b.valid_from == a.valid_from) & (b.detail.customer_id < a.detail.customer_id)), b).otherwise(a))
    return (bought.join(people, "customer_unique_id", "left").withColumn("_v", best)
            .select("order_id", "customer_unique_id", "order_purchase_timestamp", F.col("_v.detail.customer_id").alias("known_customer_id"),
                    F.col("_v.detail.customer_zip_code_prefix").alias("customer_zip_code"), "_v.detail.customer_city",
                    "_v.detail.customer_state", "_v.valid_from"))
