"""Products and categories: demand, value, outliers, translation gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mercato.operators.scan import global_running_total, percentiles_in_groups
from mercato.operators.sketches import frequent_items
from mercato.schemas import MONEY
from mercato.session import cut_lineage

def _zero():
    return F.lit(0).cast(MONEY)


def _with_category(sold_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    names = dim_product.select("product_id", F.col("product_category_name_english").alias("category"))
    return sold_lines.join(names, "product_id", "left")


def top_products_per_category(sold_lines: DataFrame, dim_product: DataFrame, top: int = 5) -> DataFrame:
    """The best-selling products by items in each English category.

    The rank filter becomes a partial ``WindowGroupLimit`` before the shuffle,
    so each task forwards at most ``top`` products per category.
    """
    sold = sold_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("price"), _zero()).cast(MONEY).alias("revenue"))
    per = _with_category(sold, dim_product).where(F.col("category").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("revenue").desc(), F.col("product_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int"), "product_id", "units", "revenue"))


def freight_ratio_by_category(sold_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Item value, freight and freight as a fraction of value per English category."""
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    sold = sold_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.when(both, F.col("price"))).alias("revenue"),
        F.sum(F.when(both, F.col("freight_value"))).alias("freight"))
    g = (_with_category(sold, dim_product).groupBy("category")
         .agg(F.sum("items").alias("items"), F.coalesce(F.sum("revenue"), _zero()).cast(MONEY).alias("revenue"),
              F.coalesce(F.sum("freight"), _zero()).cast(MONEY).alias("freight")))
    return g.withColumn("freight_ratio", F.when(F.col("revenue") != 0,
                                                (F.col("freight") / F.col("revenue")).cast("double")))


def order_value_quantiles(sold_lines: DataFrame, dim_product: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item price per category.

    ``percentile_approx`` keeps a fixed-size sketch per category and merges
    sketches across tasks; its rank error is about 1/accuracy.
    """
    p = F.col("price").cast("double")
    q = F.percentile_approx(p, [0.5, 0.9, 0.99], accuracy)
    g = (_with_category(sold_lines.where(F.col("price").isNotNull()), dim_product)
         .groupBy("category").agg(F.count(F.lit(1)).alias("items"), q.alias("_q")))
    return g.select("category", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_products(sold_lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Products making at least ``phi`` of all items sold, from a mergeable sketch."""
    return frequent_items(sold_lines, "product_id", phi)


def product_revenue_pareto(sold_lines: DataFrame, share: float = 0.8) -> DataFrame:
    """Products, by revenue descending, up to the one crossing ``share`` of the total.

    Ranking and running totals use a distributed scan, not a one-task window.
    """
    per = (sold_lines.where(F.col("price").isNotNull())
           .groupBy("product_id").agg(F.sum("price").cast(MONEY).alias("revenue")))
    total = per.agg(F.sum("revenue")).scalar()  # a scalar subquery, not a join
    ranked = global_running_total(per, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue",
                                  rank_name="rank", total_name="_cum")
    before = F.col("_cum") - F.col("revenue")
    return (ranked.where(before < F.lit(share) * total)
            .select("rank", "product_id", "revenue",
                    (F.col("_cum").cast("double") / total.cast("double")).alias("cumulative_share")))


def products_missing_translation(dim_product: DataFrame) -> DataFrame:
    """Products without an English category name, and why."""
    return (dim_product.where(F.col("product_category_name_english").isNull())
            .select("product_id", "product_category_name",
                    F.when(F.col("product_category_name").isNull(), F.lit("no_category"))
                    .otherwise(F.lit("untranslated")).alias("reason")))


def product_measure_outliers(dim_product: DataFrame, fence: float = 3.0) -> DataFrame:
    """Products whose weight or package volume lies far outside their category's
    quartiles, plus products weighing 0.

    Quartiles are exact and interpolate linearly between order statistics. A
    category's distinct values are ranked in ranges of similar magnitude, each in its own task.
    """
    d = dim_product.select(
        "product_id", "product_category_name",
        F.col("product_weight_g").cast("double").alias("weight_g"),
        (F.col("product_length_cm").cast("double") * F.col("product_height_cm").cast("double")
         * F.col("product_width_cm").cast("double")).alias("volume_cm3"))
    long = d.select("product_id", "product_category_name",
                    F.explode(F.array(F.struct(F.lit("weight_g").alias("measure"), F.col("weight_g").alias("value")),
                                      F.struct(F.lit("volume_cm3").alias("measure"), F.col("volume_cm3").alias("value"))))
                    .alias("m")).select("product_id", "product_category_name", "m.measure", "m.value")
    long = long.where(F.col("value").isNotNull())
    magnitude = F.signum("value") * F.floor(F.log2(F.abs("value") + 1) * 64)
    quart = percentiles_in_groups(long, ["product_category_name", "measure"], "value", magnitude, {"q1": 0.25, "q3": 0.75})
    quart = quart.select(F.col("product_category_name").alias("_cat"), F.col("measure").alias("_measure"), "q1", "q3")
    j = long.join(quart, F.col("product_category_name").eqNullSafe(F.col("_cat"))
                  & (F.col("measure") == F.col("_measure"))).select(
        "product_id", "measure", "product_category_name", "value", "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    flag = ((F.col("value") < F.col("q1") - F.lit(fence) * iqr) | (F.col("value") > F.col("q3") + F.lit(fence) * iqr)
            | ((F.col("measure") == "weight_g") & (F.col("value") == 0)))
    return j.where(flag)


def product_pair_cooccurrence(sold_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift.

    Baskets are reduced to distinct (order, product) first, and products in
    fewer than ``min_orders`` orders are dropped before the basket self-join
    (a pair can never be more frequent than either product), so only
    candidate pairs are formed. AQE splits a very large basket across tasks.
    """
    baskets = cut_lineage(sold_lines.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct())
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    frequent = per_product.where(F.col("n_orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    n = baskets.agg(F.countDistinct("order_id")).scalar()
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("n_orders").alias("_na"))
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("n_orders").alias("_nb"))
    out = pairs.join(fa, "product_a").join(fb, "product_b")
    return out.select("product_a", "product_b", "orders",
                      (F.col("orders") / n).cast("double").alias("support"),
                      (F.col("orders").cast("double") * n / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))
