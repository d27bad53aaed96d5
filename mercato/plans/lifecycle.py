"""Order life cycle: milestones, stage durations, status funnel, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mercato.functions.calendar import days_between, hours_between
from mercato.schemas import VALID_STATUSES



def _milestones():
    return (F.col("order_purchase_timestamp"), F.col("order_approved_at"), F.col("order_delivered_carrier_date"),
            F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))


def late_delivery_orders(silver: DataFrame) -> DataFrame:
    """Orders delivered strictly after their estimate, whatever their status."""
    PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATE = _milestones()
    return (silver.where(DELIVERED.isNotNull() & ESTIMATE.isNotNull() & (DELIVERED > ESTIMATE))
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_estimated_delivery_date", "order_delivered_customer_date",
                    days_between(DELIVERED, ESTIMATE).alias("days_late")))


def fulfillment_stage_durations(silver: DataFrame) -> DataFrame:
    """Hours to approval and days to handover, in transit and in total, per order."""
    PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATE = _milestones()
    return silver.select(
        "order_id", "order_status",
        hours_between(APPROVED, PURCHASE).alias("approval_hours"),
        days_between(CARRIER, APPROVED).alias("handover_days"),
        days_between(DELIVERED, CARRIER).alias("transit_days"),
        days_between(DELIVERED, PURCHASE).alias("total_days"))


def order_status_funnel(silver: DataFrame) -> DataFrame:
    """Orders per status with their share and how many reached each milestone."""
    PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATE = _milestones()
    g = silver.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.count(APPROVED).alias("with_approval"),
        F.count(CARRIER).alias("with_carrier"), F.count(DELIVERED).alias("with_delivery"))
    # One row per status: the share's total is a window over a tiny table.
    total = F.sum("orders").over(Window.partitionBy())
    return g.select("order_status", "orders", (F.col("orders") / total).cast("double").alias("share"),
                    "with_approval", "with_carrier", "with_delivery")


def milestone_order_anomalies(silver: DataFrame) -> DataFrame:
    """One row per (order, anomaly) for milestones that contradict each other or the status."""
    PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATE = _milestones()
    status = F.col("order_status")
    delivered = status == "delivered"
    rules = [
        ("approved_before_purchase", APPROVED < PURCHASE),
        ("carrier_before_approval", CARRIER < APPROVED),
        ("delivered_before_carrier", DELIVERED < CARRIER),
        ("delivered_without_time", delivered & DELIVERED.isNull()),
        ("delivered_without_carrier", delivered & CARRIER.isNull()),
        ("time_without_delivered", DELIVERED.isNotNull() & (status != "delivered")),
        ("status_not_allowed", status.isNull() | ~status.isin(*VALID_STATUSES)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return (silver.select("order_id", "order_status", F.explode(F.array_compact(flags)).alias("anomaly"))
            .select("order_id", "anomaly", "order_status"))
