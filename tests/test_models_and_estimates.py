"""Held-out quality of the models and error bounds of the approximate jobs, at sf0.01."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions.calendar import days_between
from mercato.plans.warehouse_inputs import Warehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_late_delivery_auc(spark, folder):
    r = jobs.late_delivery_classifier(spark, folder).toPandas()
    assert r.probability.between(0, 1).all()
    ranks = r.probability.rank(method="average")
    pos = r.label.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.70


def test_delivery_days_beats_median(spark, folder):
    r = jobs.delivery_days_regression(spark, folder).toPandas()
    fo = Warehouse(spark, folder).fact_orders.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & (F.col("order_purchase_timestamp") < F.lit("2023-03-01 00:00:00+00:00").cast("timestamp")))
    med = np.median(fo.select(days_between(F.col("order_delivered_customer_date"),
                                           F.col("order_purchase_timestamp")).alias("d")).toPandas().d)
    assert np.mean(np.abs(r.prediction - r.actual)) <= 1.02 * np.mean(np.abs(med - r.actual))


def test_quantiles_within_rank_error(spark, folder):
    w = Warehouse(spark, folder)
    q = {r.category: r for r in jobs.order_value_quantiles(spark, folder).collect()}
    names = w.dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    prices = (w.sold_lines.where(F.col("price").isNotNull()).join(names, "product_id", "left")
              .select("category", F.col("price").cast("double").alias("p")).toPandas())
    for cat, grp in prices.groupby(prices.category.fillna("<null>")):
        row = q[None if cat == "<null>" else cat]
        v = grp.p.to_numpy()
        assert row["items"] == len(v)
        for quant, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert (v < got).sum() <= (quant + 0.01) * len(v)
            assert (v <= got).sum() >= (quant - 0.01) * len(v)


def test_distinct_people_within_two_percent(spark, folder):
    got = {r.month: r.people for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    w = Warehouse(spark, folder)
    from mercato.functions.calendar import utc_month
    exact = {r.month: r.n for r in w.orders_with_person.where(F.col("order_purchase_timestamp").isNotNull())
             .groupBy(utc_month(F.col("order_purchase_timestamp")).alias("month"))
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.02 * n


def test_top_products_bounds(spark, folder):
    got = {r.product_id: r.est_units for r in jobs.approx_top_products(spark, folder).collect()}
    units = {r.product_id: r.n for r in Warehouse(spark, folder).sold_lines.groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    n, phi = sum(units.values()), 0.001
    assert {p for p, u in units.items() if u >= phi * n} <= set(got)
    for p, est in got.items():
        assert units[p] >= 0.9 * phi * n and abs(est - units[p]) <= 0.1 * phi * n


def test_nine_in_ten_orders_keep_their_promised_date(spark, folder):
    orders = Warehouse(spark, folder).fact_orders
    promised = jobs.delivery_promise_dates(spark, folder)
    cut = F.lit("2023-03-01 00:00:00").cast("timestamp")
    assert promised.where("promised_date IS NULL").count() == 0
    assert promised.count() == orders.where(F.col("order_purchase_timestamp") >= cut).count()
    r = (promised.join(orders, "order_id")
         .where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
         .selectExpr("to_date(order_delivered_customer_date) <= promised_date AS kept", "datediff(order_estimated_delivery_date, promised_date) AS sooner")
         .toPandas())
    assert abs(r.kept.mean() - 0.9) <= 0.03 + 1.2 / len(r) ** 0.5 and r.sooner.mean() > 0
