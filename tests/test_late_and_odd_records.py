"""Late records, changed settings and odd payloads lose no rows."""

import datetime as dt

from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions.payload import parse_order_payload
from mercato.plans.bronze import to_bronze
from mercato.session import work_dir
from mercato.streaming.dedup import new_records
from mercato.streaming.upsert import clean_orders, merge_records, state_table


def feed(spark, rows):
    """Made-up topic records: (order, hour, offset)."""
    data = [(o.encode(), f'{{"order_id": "{o}", "customer_id": "c"}}'.encode(), "t", 0, n, dt.datetime(2023, 1, 1, h)) for o, h, n in rows]
    return to_bronze(spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"))


def test_a_late_distinct_record_is_landed(spark):
    first = feed(spark, [("a", 9, 0), ("b", 12, 1), ("b", 12, 2)])
    landed = new_records(first, first.limit(0))
    assert sorted(r.order_id for r in landed.collect()) == ["a", "b"]
    late = feed(spark, [("late", 8, 3), ("a", 9, 4)])
    assert [r.order_id for r in new_records(late, landed).collect()] == ["late"]


def test_bucket_count_may_change_between_merges(spark):
    table = state_table(spark, f"{work_dir(spark, 'buckets')}/state")
    orders = [f"o{i}" for i in range(40)]
    merge_records(table, feed(spark, [(o, 1, i) for i, o in enumerate(orders)]), buckets=8)
    merge_records(table, feed(spark, [(o, 2, 100 + i) for i, o in enumerate(orders[:20])]), buckets=5)
    assert sorted(r.order_id for r in clean_orders(table).collect()) == sorted(orders)


def test_a_payload_is_exactly_one_object(spark):
    good = '{"order_id": "x", "customer_id": NaN}'
    texts = {good: "x", good + "\n": "x", "\t" + good: "x", good + " junk }": None, f"{good} {good}": None, f"{good},{good}": None, f"[{good}]": None, "": None, good[:-1]: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_order_payload(F.col("t")).getField("order_id").alias("o"))
    assert {r.t: r.o for r in df.collect()} == texts


def test_forecast_covers_every_week(spark, data_root):
    weeks = jobs.category_demand_forecast(spark, f"{data_root}/sf0.001").groupBy("category").count().collect()
    assert weeks and all(r["count"] == 9 for r in weeks)


def test_segments_cover_every_person(spark, data_root):
    out = jobs.customer_segments_kmeans(spark, f"{data_root}/sf0.001")
    assert out.agg(F.countDistinct("segment")).first()[0] == 5 and out.where("recency_days < 0").count() == 0
