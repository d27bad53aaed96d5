"""The validated refresh publishes all tables at once, or nothing."""

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import gold, publish
from mercato.plans.warehouse_inputs import Warehouse
from mercato.sources.lake import VersionedTable
from mercato.schemas import STAR_TABLES, VALID_STATUSES


def test_refresh_publishes_only_when_checks_pass(spark, data_root, tmp_path):
    w = Warehouse(spark, f"{data_root}/sf0.001", run_time=F.lit("2026-01-01 00:00:00").cast("timestamp"))
    # The raw data is deliberately dirty; keep only rows that pass the checks for the passing run.
    silver = w.silver.where(F.col("order_status").isin(*VALID_STATUSES) & F.col("order_purchase_timestamp").isNotNull())
    customers = w.dim_customer.where(F.col("customer_state").isNotNull())

    def build_star(staged_silver):
        return {"dim_customer": customers, "dim_product": w.dim_product, "dim_seller": w.dim_seller,
                "dim_date": gold.dim_date(staged_silver), "fact_orders": gold.fact_orders(staged_silver, w.lines),
                "fact_order_items": w.fact_order_items}

    target = str(tmp_path / "warehouse")
    n_orders = silver.count()
    n_customers = customers.count()
    ok = {r.table_name: r for r in publish.refresh_warehouse(spark, silver, build_star, n_orders, n_customers,
                                                             target).collect()}
    assert all(r.published for r in ok.values())
    version = VersionedTable(spark, target, None).current().number
    assert publish.read_published(spark, target, "fact_orders").count() == ok["fact_orders"].row_count
    # Impossible bounds make the row-count check fail: nothing new may be published.
    bad = publish.refresh_warehouse(spark, silver, build_star, 10 * n_orders, n_customers, target).collect()
    assert not any(r.published for r in bad)
    assert VersionedTable(spark, target, None).current().number == version
    # A rerun replaces, never appends.
    publish.refresh_warehouse(spark, silver, build_star, n_orders, n_customers, target)
    assert publish.read_published(spark, target, "fact_orders").count() == ok["fact_orders"].row_count


def test_lasting_targets_are_replaced_or_continued(spark, data_root, tmp_path):
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    first = jobs.silver_orders_refresh(spark, small, str(tmp_path / "silver")).count()
    second = jobs.silver_orders_refresh(spark, odd, str(tmp_path / "silver")).count()
    assert first != second == jobs.silver_orders_refresh(spark, odd).count()
    landed = jobs.bronze_stream_ingest(spark, small, str(tmp_path / "raw")).count()
    assert jobs.bronze_stream_ingest(spark, small, str(tmp_path / "raw")).count() == landed
