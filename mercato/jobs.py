"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables, and returns its result as a DataFrame.

Jobs that write (the clean table, quarantines, the star schema) put their
tables in a fresh folder under the session's checkpoint folder, or in the lasting
``target`` they are given, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.functions.timeparse import parse_event_time
from mercato.plans import (checks, constrained, customers, documents, extracts, feed as feed_plans, history, lifecycle, load_metrics, order_lookup,
                           places, products, publish, retention, sales, sellers)
from mercato.plans import silver as silver_plans
from mercato.plans.warehouse_inputs import Warehouse
from mercato.schemas import EXTRACT_COLUMNS, SILVER
from mercato.session import cut_lineage, work_dir
from mercato.sources.lake import VersionedTable
from mercato.sources.tables import read_csv_extract, read_snapshots


# --- star schema -----------------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: one row per customer id."""
    return Warehouse(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with English category names."""
    return Warehouse(spark, folder).dim_product


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: one row per seller id."""
    return Warehouse(spark, folder).dim_seller


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of observed purchase dates."""
    return Warehouse(spark, folder).dim_date


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: clean orders with line count, value and freight."""
    return Warehouse(spark, folder).fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item fact: every extract line with a dense surrogate key."""
    return Warehouse(spark, folder).fact_order_items


# --- clean order table -----------------------------------------------------

def silver_orders_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the clean order table from the whole feed, one folder per status; read it back.

    At a lasting ``target`` the new table replaces the old one in one step.
    """
    table = VersionedTable(spark, target or work_dir(spark, "silver-refresh"), SILVER)
    part = table.new_part("silver_orders")
    publish.refresh_silver(Warehouse(spark, folder).bronze, f"{table.root}/{part}")
    table.publish({"silver_orders": part})
    return silver_plans.read_silver(spark, f"{table.root}/{part}")


def silver_status_partition_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status, read from the clean table's status folders; an empty status counts as none."""
    table = silver_orders_refresh(spark, folder)
    return table.groupBy(F.nullif("order_status", F.lit("")).alias("order_status")).agg(F.count(F.lit(1)).alias("orders"))


def silver_row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of one clean-table refresh, recorded by the refresh itself."""
    w = Warehouse(spark, folder)
    base = work_dir(spark, "silver-audit")
    counts = publish.refresh_silver(w.bronze, f"{base}/silver")
    return publish.write_audit(spark, counts, f"{base}/audit")


def bronze_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records whose payload yields no order, quarantined with a reason."""
    w = Warehouse(spark, folder)
    path = f"{work_dir(spark, 'rejects')}/quarantine"
    publish.quarantine_rejects(w.bronze, path)
    return spark.read.parquet(path)


def order_extract_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Order extract rows with a valid purchase time, typed; the rest quarantined."""
    w = Warehouse(spark, folder)
    base = work_dir(spark, "typed-scan")
    publish.typed_order_scan(w.order_extract, f"{base}/orders", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/orders")


def warehouse_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild clean orders and the star schema; publish only if all checks pass.

    A lasting ``target`` keeps its published tables until a later run passes, which then replaces them.
    """
    w = Warehouse(spark, folder)
    exp_o = w.keep_latest().count()
    exp_c = checks.expected_customers(w.customers).collect()[0][0]
    return publish.refresh_warehouse(spark, w.silver, w.star, exp_o, exp_c, target or work_dir(spark, "warehouse"))


def warehouse_constrained_refresh(spark: SparkSession, folder: str, target: str | None = None, before: str | None = None) -> DataFrame:
    """Rebuild the star schema in ``target`` under its text limits and references; violating rows go to a quarantine.

    ``before`` leaves out feed records from that time (UTC) on.
    """
    w = Warehouse(spark, folder)
    if before is not None:
        w.feed = w.feed.where(F.col("timestamp") < parse_event_time(F.lit(before)))
    return constrained.refresh(spark, w.star(cut_lineage(w.silver)), target or work_dir(spark, "constrained-warehouse"))


# --- quality and contracts -------------------------------------------------

def gold_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The ten quality checks on the candidate order fact and customer dimension."""
    w = Warehouse(spark, folder)
    exp_o = w.keep_latest().count()
    exp_c = checks.expected_customers(w.customers).collect()[0][0]
    return checks.quality_suite(w.fact_orders, w.dim_customer, exp_o, exp_c)


def gold_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Checks run, passed and failed per table and overall."""
    from mercato.operators.quality import summarise

    return summarise(gold_quality_suite(spark, folder))


def gold_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the star-schema load may proceed."""
    from mercato.operators.quality import gate

    return gate(gold_quality_suite(spark, folder))


def gold_foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Star-schema child keys with no parent."""
    w = Warehouse(spark, folder)
    items = w.lines.select("order_id", "product_id", "seller_id")
    return checks.foreign_key_violations(w.keep_latest(), w.fact_orders, items, w.dim_product, w.dim_seller, w.dim_customer)


def gold_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Star-schema text values longer than the warehouse column limits."""
    w = Warehouse(spark, folder)
    tables = {"dim_customer": w.dim_customer, "dim_product": w.dim_product, "dim_seller": w.dim_seller,
              "fact_orders": w.fact_orders, "fact_order_items": w.lines}
    return checks.length_violations(tables)


def extract_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated natural keys of the raw extracts."""
    w = Warehouse(spark, folder)
    return checks.extract_key_violations({n: w.extract(n) for n in checks.EXTRACT_KEYS})


def csv_extract_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of the header-CSV extracts in ``folder`` holds."""
    return extracts.column_profile(spark, {n: read_csv_extract(spark, f"{folder}/{n}.csv", n) for n in EXTRACT_COLUMNS})


def order_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the feed or the extract lacks, and fields on which they disagree."""
    w = Warehouse(spark, folder)
    return extracts.order_source_reconciliation(w.order_extract, w.silver)


# --- orders ----------------------------------------------------------------

def late_delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.late_delivery_orders(Warehouse(spark, folder).silver)


def fulfillment_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.fulfillment_stage_durations(Warehouse(spark, folder).silver)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.order_status_funnel(Warehouse(spark, folder).silver)


def milestone_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle.milestone_order_anomalies(Warehouse(spark, folder).silver)


def weekday_hour_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_hour_orders(Warehouse(spark, folder).silver)


def clustered_order_scan(spark: SparkSession, folder: str, start: str = "2022-11-01 00:00:00", end: str = "2022-12-01 00:00:00",
                         person: str | None = None, rows_per_file: int = order_lookup.ROWS_PER_FILE) -> DataFrame:
    """Orders of a period, of a person (by default the one with the most orders) and of both, from a table laid out for such lookups."""
    w = Warehouse(spark, folder)
    people = w.dim_customer.select("customer_id", order_lookup.PERSON)
    orders = cut_lineage(w.silver.join(people, "customer_id", "left").select("order_id", order_lookup.PERSON, order_lookup.TIME, "order_status"))
    target = work_dir(spark, "order-lookup")
    order_lookup.store(orders, target, rows_per_file)
    period, one = {"start": start, "end": end}, {"person": person or order_lookup.busiest_person(orders)}
    found = [order_lookup.find(spark, target, name, **by) for name, by in (("period", period), ("person", one), ("both", period | one))]
    return found[0].union(found[1]).union(found[2])


def order_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every clean order with buyer, lines and status history, exported as JSON documents."""
    w = Warehouse(spark, folder)
    found = documents.order_documents(w.silver, w.feed, w.typed_lines, w.dim_customer, w.dim_product, w.dim_seller)
    return documents.export(spark, found, target or f"{work_dir(spark, 'order-documents')}/orders")


def customer_data_retention(spark: SparkSession, folder: str, target: str | None = None, cut: str = "2022-03-01 00:00:00") -> DataFrame:
    """Row counts of all tables before and after removing people who last bought before ``cut`` (UTC)."""
    return retention.forget_inactive_people(spark, folder, target or f"{work_dir(spark, 'retention')}/tables", cut)


# --- sales -----------------------------------------------------------------

def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales_summary(Warehouse(spark, folder).fact_orders)


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sales.monthly_revenue_by_category(w.typed_lines, w.fact_orders, w.dim_product)


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_growth(Warehouse(spark, folder).fact_orders)


def running_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sales.running_revenue_by_day(Warehouse(spark, folder).fact_orders)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sales.basket_size_distribution(w.fact_orders, w.lines)


# --- customers -------------------------------------------------------------

def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customers(Warehouse(spark, folder).orders_with_person)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(Warehouse(spark, folder).orders_with_person)


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(Warehouse(spark, folder).orders_with_person)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_order_gaps(Warehouse(spark, folder).orders_with_person)


def customer_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every customer's details, from all extracts taken so far."""
    return history.customer_versions(read_snapshots(spark, folder))


def orders_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean order with its buyer's details as known at purchase."""
    w = Warehouse(spark, folder)
    return history.orders_with_version(w.silver, w.dim_customer, history.customer_versions(read_snapshots(spark, folder)))


def customer_city_variants(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return customers.city_variants(w.customers, w.sellers)


def place_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """City names that may be misspelt, with the commonest name one letter away."""
    return places.place_name_repair(customer_city_variants(spark, folder))


def quality_metric_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quality figures of every customer extract, alone and of all so far.

    With a lasting ``target`` only extracts that are new since the last run are read.
    """
    base = target or f"{work_dir(spark, 'load-metrics')}/metrics"
    load_metrics.record_new_loads(spark, read_snapshots(spark, folder), EXTRACT_COLUMNS["customer_extract"], "extracted_at", base)
    return load_metrics.metric_history(spark, base)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and approximate distinct people per purchase month.

    A mergeable HLL sketch (lgConfigK 16, about 0.4% relative error) per month;
    small months stay in the sketch's sparse mode, which is exact in practice.
    """
    from mercato.functions.calendar import utc_month

    o = Warehouse(spark, folder).orders_with_person.where(F.col("order_purchase_timestamp").isNotNull())
    return (o.groupBy(utc_month(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", 16)).alias("people")))


# --- sellers ---------------------------------------------------------------

def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.top_sellers_by_revenue(Warehouse(spark, folder).sold_lines)


def revenue_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.revenue_by_seller_state(w.sold_lines, w.dim_seller)


def seller_daily_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.seller_daily_revenue_rank(w.typed_lines, w.fact_orders)


def seller_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_revenue_concentration(Warehouse(spark, folder).sold_lines)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.seller_scorecard(w.typed_lines, w.fact_orders)


def seller_dispatch_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.seller_dispatch_deadlines(w.lines, w.silver)


def seller_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.seller_activity_streaks(w.typed_lines, w.fact_orders)


def cross_state_shipments(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.cross_state_shipments(w.typed_lines, w.fact_orders, w.dim_seller, w.dim_customer)


def delivery_performance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return sellers.delivery_performance_by_state(w.fact_orders, w.dim_customer)


# --- products --------------------------------------------------------------

def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return products.top_products_per_category(w.sold_lines, w.dim_product)


def freight_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return products.freight_ratio_by_category(w.sold_lines, w.dim_product)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return products.order_value_quantiles(w.sold_lines, w.dim_product)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.approx_top_products(Warehouse(spark, folder).sold_lines)


def product_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_revenue_pareto(Warehouse(spark, folder).sold_lines)


def products_missing_translation(spark: SparkSession, folder: str) -> DataFrame:
    return products.products_missing_translation(Warehouse(spark, folder).dim_product)


def product_measure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_measure_outliers(Warehouse(spark, folder).dim_product)


# --- feed ------------------------------------------------------------------

def feed_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.feed_partition_offsets(Warehouse(spark, folder).feed)


def feed_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.feed_late_messages(Warehouse(spark, folder).feed)


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of order messages by kind of value, with those that the schema lacks or no message has."""
    return feed_plans.feed_schema_drift(Warehouse(spark, folder).feed)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.order_status_transitions(Warehouse(spark, folder).feed)


def order_status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.order_status_as_of(Warehouse(spark, folder).feed)


# --- streams ---------------------------------------------------------------

def bronze_stream_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land every feed record, read as a stream, in the raw table; return the table.

    With a lasting ``target`` a later run goes on from its checkpoint there.
    """
    from mercato.sources.tables import feed_files_glob
    from mercato.streaming.ingest import raw_table, read_topic_stream, run_bronze_ingest_until_exhausted

    base = target or work_dir(spark, "bronze-ingest")
    table = raw_table(spark, f"{base}/raw")
    records = read_topic_stream(spark, feed_files_glob(folder), fmt="parquet")
    run_bronze_ingest_until_exhausted(records, table, f"{base}/_checkpoint")
    return table.read()


def silver_orders_streaming_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Maintain the clean order table from the stream, upserting each micro-batch.

    With a lasting ``target`` a later run goes on from its checkpoint there.
    """
    from mercato.sources.tables import feed_files_glob
    from mercato.streaming.ingest import read_topic_stream
    from mercato.streaming.upsert import clean_orders, start_silver_upsert, state_table

    base = target or work_dir(spark, "silver-upsert")
    table = state_table(spark, f"{base}/state")
    records = read_topic_stream(spark, feed_files_glob(folder), fmt="parquet")
    # The session's shuffle partitions are sized to the data; use them as the hash layout.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    q = start_silver_upsert(records, table, f"{base}/_checkpoint", buckets=buckets, available_now=True)
    q.awaitTermination()
    return clean_orders(table)


def order_fact_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The order fact, kept current from the feed and the line extract as two streams.

    With a lasting ``target`` a later run goes on from its checkpoint there.
    """
    from mercato.sources.tables import feed_files_glob, read_extract_stream
    from mercato.streaming.ingest import read_topic_stream
    from mercato.streaming.order_facts import fact_table, order_facts, start_order_facts

    base = target or work_dir(spark, "order-facts")
    table = fact_table(spark, f"{base}/fact_orders")
    records = read_topic_stream(spark, feed_files_glob(folder), fmt="parquet")
    lines = read_extract_stream(spark, feed_files_glob(folder, "order_line_extract"), "order_line_extract")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start_order_facts(records, lines, table, f"{base}/_checkpoint", buckets, available_now=True).awaitTermination()
    return order_facts(table)


def stalled_order_alerts(spark: SparkSession, folder: str, target: str | None = None, limit_days: float = 7.0) -> DataFrame:
    """Orders that waited longer than ``limit_days`` in one status, from the feed read as a stream.

    With a lasting ``target`` a later run goes on from its checkpoint there.
    """
    from mercato.sources.tables import feed_files_glob
    from mercato.streaming.ingest import read_topic_stream
    from mercato.streaming.stalls import stalled_orders, start_stall_watch, stays_table

    base = target or work_dir(spark, "stalled-orders")
    table = stays_table(spark, f"{base}/stays")
    records = read_topic_stream(spark, feed_files_glob(folder), fmt="parquet")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    start_stall_watch(records, table, f"{base}/_checkpoint", buckets, available_now=True).awaitTermination()
    return stalled_orders(table, limit_days)


def stream_orders_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct orders and bad payloads per hour of producer time, from the stream."""
    from mercato.sources.tables import feed_files_glob
    from mercato.streaming.hourly import hourly_counts, hourly_table, start_hourly_counts
    from mercato.streaming.ingest import read_topic_stream

    base = work_dir(spark, "hourly")
    table = hourly_table(spark, f"{base}/counts")
    start_hourly_counts(read_topic_stream(spark, feed_files_glob(folder), fmt="parquet"), table, f"{base}/_checkpoint", available_now=True).awaitTermination()
    return hourly_counts(table)


def stream_dedup_within_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Land the stream with repeated records (copies and retries) dropped within a watermark."""
    from mercato.sources.tables import feed_files_glob
    from mercato.streaming.dedup import start_dedup_ingest
    from mercato.streaming.ingest import raw_table, read_topic_stream

    base = work_dir(spark, "dedup-ingest")
    table = raw_table(spark, f"{base}/raw")
    records = read_topic_stream(spark, feed_files_glob(folder), fmt="parquet")
    start_dedup_ingest(records, table, f"{base}/_checkpoint", available_now=True).awaitTermination()
    return table.read()


def replay_orders_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the extracts as keyed order and line messages; return what was sent."""
    from mercato.plans.replay import order_messages, publish

    w = Warehouse(spark, folder)
    target = f"{work_dir(spark, 'replay')}/topics"
    publish(order_messages(w.order_extract, w.lines), fmt="parquet", target=target)
    sent = spark.read.parquet(target)
    return sent.select("topic", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "seq")


# --- learning --------------------------------------------------------------

ML_CUT = "2023-03-01 00:00:00"


def _features(w: Warehouse) -> DataFrame:
    from mercato.plans.learning import purchase_features

    return purchase_features(w.fact_orders, w.dim_customer, w.typed_lines, w.dim_product, w.dim_seller)


def _examples(w: Warehouse) -> DataFrame:
    """The features, stored in parts for training; no more orders than feed records."""
    from mercato.plans.learning import in_parts

    return cut_lineage(in_parts(_features(w), w.feed.count()))


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of a late delivery for orders bought after the cut, from a model trained before it."""
    from mercato.plans.learning import late_delivery_classifier as fit_and_score

    return fit_and_score(_examples(Warehouse(spark, folder)), ML_CUT, f"{work_dir(spark, 'late-model')}/model")


def delivery_days_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delivery days for orders bought after the cut, from a model trained before it."""
    from mercato.plans.learning import delivery_days_regression as fit_and_predict

    return fit_and_predict(_examples(Warehouse(spark, folder)), ML_CUT, f"{work_dir(spark, 'days-model')}/model")


def delivery_promise_dates(spark: SparkSession, folder: str) -> DataFrame:
    """A delivery date that nine in ten orders keep, for orders bought after the cut."""
    from mercato.plans.learning import delivery_promise_dates as fit_and_promise

    return fit_and_promise(_examples(Warehouse(spark, folder)), ML_CUT, f"{work_dir(spark, 'promise-model')}/model")


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Five customer segments by recency, frequency and spend."""
    from mercato.plans.learning import customer_segments

    w = Warehouse(spark, folder)
    return customer_segments(w.orders_with_person, "2023-09-01 00:00:00", f"{work_dir(spark, 'kmeans')}/model")


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly items per English category for 2023-07-03 to 2023-08-28, forecast from earlier weeks."""
    from mercato.plans.learning import category_demand_forecast as forecast, weekly_category_units

    w = Warehouse(spark, folder)
    weekly = weekly_category_units(w.typed_lines, w.fact_orders, w.dim_product)
    return forecast(weekly, "2023-07-03", "2023-08-28")


def product_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least three orders, with support and lift."""
    return products.product_pair_cooccurrence(Warehouse(spark, folder).sold_lines)


def gold_primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Star-table rows whose primary key is NULL or repeated, per table and key value."""
    w = Warehouse(spark, folder)
    tables = {"dim_customer": w.dim_customer, "dim_product": w.dim_product, "dim_seller": w.dim_seller,
              "dim_date": w.dim_date, "fact_orders": w.fact_orders, "fact_order_items": w.fact_order_items}
    return checks.primary_key_violations(tables)
