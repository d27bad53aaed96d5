"""Sales over time, from the order fact and its sold lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mercato.functions.calendar import utc_date, utc_day_of_week, utc_hour, utc_month
from mercato.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)


def _money_sum(c: str):
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def _purchased(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.where(F.col("order_purchase_timestamp").isNotNull())


def daily_sales_summary(fact_orders: DataFrame) -> DataFrame:
    """Per UTC purchase date: orders, items, item value, freight, average order value."""
    return (_purchased(fact_orders)
            .groupBy(utc_date(F.col("order_purchase_timestamp")).alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("total_items"), F.lit(0)).cast("bigint").alias("items"),
                 _money_sum("total_amount").alias("revenue"),
                 _money_sum("total_freight").alias("freight"),
                 (F.sum("total_amount") / F.count("total_amount")).cast("double").alias("avg_order_value")))


def monthly_revenue_by_category(sold_lines: DataFrame, fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per purchase month and English category: items, value and distinct orders."""
    months = _purchased(fact_orders).select(
        "order_id", utc_month(F.col("order_purchase_timestamp")).alias("month"))
    names = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    return (sold_lines.join(months, "order_id")
            .join(names, "product_id", "left")
            .groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("items"), _money_sum("price").alias("revenue"),
                 F.countDistinct("order_id").alias("orders")))


def monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    return (_purchased(fact_orders)
            .groupBy(utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(_money_sum("total_amount").alias("revenue")))


def monthly_revenue_growth(fact_orders: DataFrame) -> DataFrame:
    """Item value per month and its change from the previous calendar month.

    The window runs over one row per month, a calendar-bounded table.
    """
    m = monthly_revenue(fact_orders)
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = m.select("month", "revenue",
                   F.when(F.add_months(prev_month, 1) == F.col("month"), prev_rev).alias("prev_revenue"))
    return out.select(
        "month", "revenue", F.col("prev_revenue").cast(MONEY).alias("prev_revenue"),
        F.when(F.col("prev_revenue") != 0,
               ((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).cast("double"))
        .alias("growth"))


def running_revenue_by_day(fact_orders: DataFrame) -> DataFrame:
    """Item value and orders per purchase date with running totals.

    Aggregated to one row per date first; the running window covers a
    calendar-bounded table.
    """
    d = (_purchased(fact_orders)
         .groupBy(utc_date(F.col("order_purchase_timestamp")).alias("purchase_date"))
         .agg(_money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    w = Window.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select("purchase_date", "revenue",
                    F.sum("revenue").over(w).cast(MONEY).alias("cumulative_revenue"),
                    "orders", F.sum("orders").over(w).cast("bigint").alias("cumulative_orders"))


def weekday_hour_orders(silver: DataFrame) -> DataFrame:
    """Clean orders by UTC weekday (1 = Sunday) and hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    return (silver.where(ts.isNotNull())
            .groupBy(utc_day_of_week(ts).alias("day_of_week"), utc_hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))


def basket_size_distribution(fact_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders per item count, with their share, value and distinct products."""
    distinct_products = lines.groupBy("order_id").agg(F.countDistinct("product_id").alias("_dp"))
    per_order = fact_orders.select("order_id", "total_items", "total_amount").join(
        distinct_products, "order_id", "left")
    sizes = per_order.groupBy("total_items").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue"),
        F.avg(F.when(F.col("total_items").isNotNull(), F.col("_dp"))).alias("distinct_products_avg"))
    # One row per basket size: a small table, so the share's total is a window over it.
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.select("total_items", "orders", (F.col("orders") / total).cast("double").alias("share"),
                        "revenue", F.col("distinct_products_avg").cast("double"))
