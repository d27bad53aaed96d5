"""Sellers: revenue, reach, delivery and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mercato.functions.calendar import days_between, utc_date, utc_month
from mercato.functions.timeparse import parse_event_time
from mercato.schemas import MONEY

def _zero():
    return F.lit(0).cast(MONEY)


def _money_sum(c: str):
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def seller_revenue(sold_lines: DataFrame) -> DataFrame:
    return sold_lines.groupBy("seller_id").agg(
        _money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"))


def top_sellers_by_revenue(sold_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest item value (distributed top-k, then ranked)."""
    top = seller_revenue(sold_lines).orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "seller_id", "revenue", "items", "orders")


def revenue_by_seller_state(sold_lines: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Sellers, items, value and freight per seller state (NULL state one group).

    Lines are added up per seller before the join, so a busy seller is one row there.
    """
    states = dim_seller.select("seller_id", "seller_state")
    per_seller = sold_lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value"))
    return (per_seller.join(states, "seller_id", "left")
            .groupBy("seller_state")
            .agg(F.count("seller_id").alias("sellers"), F.sum("items").alias("items"),
                 _money_sum("price").alias("revenue"), _money_sum("freight_value").alias("freight")))


def seller_daily_revenue_rank(sold_lines: DataFrame, fact_orders: DataFrame, top: int = 3) -> DataFrame:
    """Per purchase date, the sellers with dense rank 1..top by that day's value.

    The rank filter lets Spark cut each date to its leaders before the shuffle.
    """
    dates = (fact_orders.where(F.col("order_purchase_timestamp").isNotNull())
             .select("order_id", utc_date(F.col("order_purchase_timestamp")).alias("purchase_date")))
    daily = (sold_lines.where(F.col("price").isNotNull()).join(dates, "order_id")
             .groupBy("purchase_date", "seller_id").agg(F.sum("price").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("purchase_date").orderBy(F.col("revenue").desc())
    return (daily.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)
            .select("purchase_date", "seller_id", F.col("rank").cast("int"), "revenue"))


def seller_revenue_concentration(sold_lines: DataFrame) -> DataFrame:
    """Sellers, top seller and share, top-ten share and Herfindahl index, one row."""
    per = (sold_lines.where(F.col("price").isNotNull())
           .groupBy("seller_id").agg(F.sum("price").alias("revenue")))
    top10 = (per.orderBy(F.col("revenue").desc(), F.col("seller_id")).limit(10)
             .agg(F.sum("revenue")).scalar())
    overall = per.agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("_total"),
        F.min_by("seller_id", F.struct((-F.col("revenue")).alias("r"), F.col("seller_id"))).alias("top_seller_id"),
        F.max("revenue").alias("_top"),
        F.sum(F.col("revenue").cast("double") * F.col("revenue").cast("double")).alias("_sq"))
    t = F.col("_total").cast("double")
    return overall.select(
        "sellers", "top_seller_id", (F.col("_top").cast("double") / t).alias("top_seller_share"),
        (top10.cast("double") / t).alias("top10_share"), (F.col("_sq") / (t * t)).alias("hhi"))


def seller_scorecard(sold_lines: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller: orders, items, value, freight, delivered orders, speed, late share.

    Lines are first reduced to one row per (seller, order), so the per-seller
    delivery figures count each order once.
    """
    orders = fact_orders.select(
        "order_id",
        ((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
         & F.col("order_delivered_customer_date").isNotNull()).alias("_delivered"),
        days_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")).alias("_days"),
        F.col("order_estimated_delivery_date").isNotNull().alias("_has_estimate"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"))
    per_order = (sold_lines.groupBy("seller_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_rev"),
                      F.sum("freight_value").alias("_fr"))
                 .join(orders, "order_id"))
    dlv = F.col("_delivered")
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_items").cast("bigint").alias("items"),
        F.coalesce(F.sum("_rev"), _zero()).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_fr"), _zero()).cast(MONEY).alias("freight"),
        F.count_if(dlv).alias("delivered_orders"),
        F.avg(F.when(dlv, F.col("_days"))).alias("avg_delivery_days"),
        (F.count_if(dlv & F.col("_has_estimate") & F.col("_late"))
         / F.nullif(F.count_if(dlv & F.col("_has_estimate")), F.lit(0))).cast("double").alias("late_share"))


def seller_dispatch_deadlines(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Per seller: lines handed to the carrier, how many after their shipping deadline, and how late.

    Lines without a readable deadline and orders that no carrier has yet are left out.
    """
    sent = silver.select("order_id", F.unix_micros("order_delivered_carrier_date").alias("_sent")).where(F.col("_sent").isNotNull())
    due = lines.select("order_id", "seller_id", F.unix_micros(parse_event_time(F.col("shipping_limit_date"))).alias("_due"))
    hours = (F.col("_sent") - F.col("_due")) / F.lit(3.6e9)
    late = F.count_if(hours > 0)
    return (due.where(F.col("_due").isNotNull()).join(sent, "order_id").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"), late.alias("late_lines"), (late / F.count(F.lit(1))).alias("late_share"),
                 F.avg(F.when(hours > 0, hours)).alias("avg_hours_late")))


def seller_activity_streaks(sold_lines: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active calendar months per seller.

    Gaps and islands over one row per (seller, month), a table bounded by the
    calendar for each seller.
    """
    months = (fact_orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", utc_month(F.col("order_purchase_timestamp")).alias("month")))
    active = sold_lines.join(months, "order_id").select("seller_id", "month").distinct()
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("seller_id").orderBy("month")
    islands = active.withColumn("_island", idx - F.row_number().over(w))
    return (islands.groupBy("seller_id", "_island")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).cast("int").alias("months"))
            .drop("_island"))


def cross_state_shipments(lines: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame,
                          dim_customer: DataFrame) -> DataFrame:
    """Items, orders and freight per (seller state, customer state).

    ``lines`` may include lines of unknown orders: the inner join with the
    order fact keeps only sold lines.
    """
    seller_state = dim_seller.select("seller_id", "seller_state")
    order_state = (fact_orders.select("order_id", "customer_id")
                   .join(dim_customer.select("customer_id", "customer_state"), "customer_id", "left")
                   .select("order_id", "customer_state"))
    return (lines.join(order_state, "order_id", "inner")
            .join(seller_state, "seller_id", "left")
            .groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
                 F.coalesce(F.sum("freight_value"), _zero()).cast(MONEY).alias("freight"),
                 F.avg(F.col("freight_value").cast("double")).alias("avg_freight")))


def delivery_performance_by_state(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders, delivery days, slack against the estimate and late share per customer state."""
    d = fact_orders.where((F.col("order_status") == "delivered")
                          & F.col("order_purchase_timestamp").isNotNull()
                          & F.col("order_delivered_customer_date").isNotNull())
    d = d.join(dim_customer.select("customer_id", "customer_state"), "customer_id", "left")
    est = F.col("order_estimated_delivery_date")
    dl = F.col("order_delivered_customer_date")
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(days_between(dl, F.col("order_purchase_timestamp"))).alias("avg_delivery_days"),
        F.avg(days_between(dl, est)).alias("avg_days_vs_estimate"),
        F.count_if(dl > est).alias("late_orders"),
        (F.count_if(dl > est) / F.nullif(F.count(est), F.lit(0))).cast("double").alias("late_share"))
