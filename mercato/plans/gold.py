"""Gold: the star schema's four dimensions and two facts.

Every builder takes already-read frames and returns a frame; nothing here runs
a job except the dense key of the item fact (one count per input partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from mercato.functions.calendar import utc_date
from mercato.functions.money import read_int, read_money, read_number
from mercato.operators.dedup import first_per_key
from mercato.operators.rollup import attach_rollup
from mercato.operators.surrogate import with_dense_id
from mercato.schemas import MILESTONES, MONEY

PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def _stamp(run_time: Column | None) -> Column:
    return (run_time if run_time is not None else F.current_timestamp()).cast("timestamp")


def dim_customer(customers: DataFrame, run_time: Column | None = None) -> DataFrame:
    """One row per customer_id; text copied unchanged, zips keep leading zeros.

    Among repeated ids the survivor is the smallest on the other columns.
    """
    survivors = first_per_key(
        customers, ["customer_id"],
        ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"])
    return survivors.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("customer_zip_code"),
        "customer_city", "customer_state", _stamp(run_time).alias("created_at"))


def english_names(category: DataFrame) -> DataFrame:
    """One English name per local category key: the code-point smallest."""
    return category.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))


def dim_product(products: DataFrame, category: DataFrame, run_time: Column | None = None) -> DataFrame:
    """One row per product with its English category name (exact key match).

    Unknown or NULL categories keep the product with a NULL English name. The
    translation table is a fixed-size lookup, which AQE broadcasts at run time.
    """
    survivors = first_per_key(products, ["product_id"])
    joined = survivors.join(english_names(category), "product_category_name", "left")
    return joined.select(
        "product_id", "product_category_name", "product_category_name_english",
        *[read_number(F.col(c), "float").alias(c) for c in PRODUCT_MEASURES],
        _stamp(run_time).alias("created_at"))


def dim_seller(sellers: DataFrame, run_time: Column | None = None) -> DataFrame:
    survivors = first_per_key(sellers, ["seller_id"],
                              ["seller_zip_code_prefix", "seller_city", "seller_state"])
    return survivors.select(
        "seller_id", F.col("seller_zip_code_prefix").alias("seller_zip_code"),
        "seller_city", "seller_state", _stamp(run_time).alias("created_at"))


def dim_date(silver: DataFrame) -> DataFrame:
    """Distinct UTC purchase dates (no gap filling) with calendar parts.

    day_of_week is 1 for Sunday through 7 for Saturday.
    """
    dates = (silver.where(F.col("order_purchase_timestamp").isNotNull())
             .select(utc_date(F.col("order_purchase_timestamp")).alias("date_id"))
             .distinct())
    dow = F.dayofweek("date_id")
    return dates.select(
        "date_id",
        F.year("date_id").alias("year"), F.month("date_id").alias("month"),
        F.dayofmonth("date_id").alias("day"), F.quarter("date_id").alias("quarter"),
        dow.alias("day_of_week"), dow.isin(1, 7).alias("is_weekend"))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Line extract rows with typed sequence and money; nothing dropped."""
    return lines.select(
        "order_id", "product_id", "seller_id",
        read_int(F.col("order_item_id")).alias("item_sequence"),
        read_money(F.col("price")).alias("price"),
        read_money(F.col("freight_value")).alias("freight_value"))


def fact_orders(silver: DataFrame, lines: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Each clean order with its line count, item value and freight.

    An order without lines has all three totals NULL. Lines of unknown orders
    are ignored. Sums are exact decimals.
    """
    priced = lines.select("order_id", read_money(F.col("price")).alias("price"),
                          read_money(F.col("freight_value")).alias("freight_value"))
    rolled = attach_rollup(
        silver.drop("kafka_timestamp", "layer"), priced, "order_id",
        {"total_items": F.count(F.lit(1)).cast("int"),
         "total_amount": F.sum("price").cast(MONEY),
         "total_freight": F.sum("freight_value").cast(MONEY)})
    return rolled.select(
        "order_id", "customer_id", "order_status", *MILESTONES,
        "total_items", "total_amount", "total_freight", "ingestion_timestamp",
        _stamp(run_time).alias("created_at"))


def fact_order_items(lines: DataFrame, run_time: Column | None = None, stable: bool = True) -> DataFrame:
    """Every extract line, typed, with a dense surrogate ``id`` 1..N.

    ``stable`` says the input is a plain scan, so its partitions can be
    recounted; otherwise the lineage is cut first.
    """
    typed = typed_lines(lines).withColumn("created_at", _stamp(run_time))
    return with_dense_id(typed, "id", stable=stable)
