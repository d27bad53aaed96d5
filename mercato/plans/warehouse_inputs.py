"""Lazy access to the raw tables of one data folder and the frames built on them.

Everything is a DataFrame definition; nothing is read until an action runs, so
a job that only needs the order fact never touches the product extract.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercato.plans import bronze as bronze_plans, gold, silver as silver_plans
from mercato.session import cut_lineage
from mercato.sources.tables import read_extract, read_feed


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, run_time: Column | None = None,
                 source_system: str = "replay"):
        self.spark = spark
        self.folder = folder
        self.run_time = run_time if run_time is not None else F.current_timestamp()
        self.source_system = source_system

    # raw inputs
    @cached_property
    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.folder)

    def extract(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name)

    @property
    def order_extract(self) -> DataFrame:
        return self.extract("order_extract")

    @property
    def lines(self) -> DataFrame:
        return self.extract("order_line_extract")

    @property
    def customers(self) -> DataFrame:
        return self.extract("customer_extract")

    @property
    def products(self) -> DataFrame:
        return self.extract("product_extract")

    @property
    def sellers(self) -> DataFrame:
        return self.extract("seller_extract")

    @property
    def category(self) -> DataFrame:
        return self.extract("category_translation")

    # bronze and silver
    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_plans.to_bronze(self.feed, self.source_system)

    @cached_property
    def parsed(self) -> DataFrame:
        return silver_plans.parse_orders(self.bronze)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest record of every order in the feed, with or without a customer."""
        return silver_plans.latest_orders(self.parsed)

    def keep_latest(self) -> DataFrame:
        """Store the latest records, so that everything built on them from here on parses the feed no more."""
        self.latest = cut_lineage(self.latest)
        return self.latest

    @cached_property
    def silver(self) -> DataFrame:
        return silver_plans.clean_orders(self.latest)

    # gold
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.customers, self.run_time)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products, self.category, self.run_time)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return gold.dim_seller(self.sellers, self.run_time)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return gold.fact_orders(self.silver, self.lines, self.run_time)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return gold.fact_order_items(self.lines, self.run_time)

    def star(self, silver: DataFrame) -> dict[str, DataFrame]:
        """The six star tables over a clean order table that is already stored."""
        return {"dim_customer": self.dim_customer, "dim_product": self.dim_product, "dim_seller": self.dim_seller,
                "dim_date": gold.dim_date(silver), "fact_orders": gold.fact_orders(silver, self.lines, self.run_time),
                "fact_order_items": self.fact_order_items}

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Every extract line, typed. Jobs that join lines to the order fact anyway
        use these: the join itself keeps only lines of clean orders."""
        return gold.typed_lines(self.lines)

    @cached_property
    def sold_lines(self) -> DataFrame:
        """Typed lines whose order is a clean order (no surrogate key needed)."""
        orders = self.silver.select("order_id")
        return gold.typed_lines(self.lines).join(orders, "order_id", "left_semi")

    @cached_property
    def orders_with_person(self) -> DataFrame:
        """Order facts joined to their customer row (orders without one left out)."""
        people = self.dim_customer.select("customer_id", "customer_unique_id", "customer_state")
        return self.fact_orders.join(people, "customer_id", "inner")
