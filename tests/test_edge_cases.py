"""Corner cases of parsing, deduplication and the star builders, on rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions.timeparse import parse_event_time, parse_strict_time
from mercato.operators.surrogate import with_dense_id
from mercato.plans import gold
from mercato.plans.bronze import to_bronze
from mercato.plans.silver import parse_rejects, read_silver, silver_orders, write_silver
from mercato.schemas import TOPIC_RECORD

UTC = dt.timezone.utc
T0 = dt.datetime(2022, 1, 1, tzinfo=UTC)


def _record(key, value, partition=0, offset=0, ts=T0):
    enc = (lambda s: None if s is None else bytearray(s.encode()))
    return (enc(key), enc(value), "shop.orders", partition, offset, ts)


def _feed(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _order(oid, cust="c1", status="shipped", purchase="2022-01-01 10:00:00"):
    c = "NaN" if cust is None else f'"{cust}"'
    return (f'{{"order_id": "{oid}", "customer_id": {c}, "order_status": "{status}", '
            f'"order_purchase_timestamp": "{purchase}", "order_approved_at": NaN, '
            f'"order_delivered_carrier_date": NaN, "order_delivered_customer_date": NaN, '
            f'"order_estimated_delivery_date": "2022-01-20 00:00:00", "source": "x"}}')


def test_envelope_keeps_null_key_and_value(spark):
    b = to_bronze(_feed(spark, [_record(None, None), _record("k", "v", offset=1)])).collect()
    assert len(b) == 2
    assert {r.order_id for r in b} == {None, "k"}


def test_unparseable_payloads_give_no_order(spark):
    bad = ['{"order_id": "a", "customer_id": "c"', "not json", "", None, '[{"order_id": "a"}]']
    feed = _feed(spark, [_record("a", v, offset=i) for i, v in enumerate(bad)])
    assert silver_orders(to_bronze(feed)).count() == 0
    reasons = sorted((r.reason or "") for r in parse_rejects(to_bronze(feed)).collect())
    assert reasons == ["empty", "empty", "not_object", "not_object", "not_object"]


def test_payload_order_id_wins_over_key(spark):
    s = silver_orders(to_bronze(_feed(spark, [_record("other", _order("o1"))]))).collect()
    assert [r.order_id for r in s] == ["o1"]


def test_nan_customer_is_missing(spark):
    feed = _feed(spark, [_record("o1", _order("o1", cust=None))])
    assert silver_orders(to_bronze(feed)).count() == 0
    rej = parse_rejects(to_bronze(_feed(spark, [_record(None, '{"order_id": NaN}'),
                                                _record(None, '{"order_id": "NaN"}', offset=1)]))).collect()
    assert [r.reason for r in rej] == ["no_order_id", "no_order_id"]


def test_lenient_and_strict_times(spark):
    texts = ["NaN", "NaT", "", "2018-02-30 00:00:00", "02/01/2018", "2018-01-02T03:04:05+03:00",
             "2018-01-02 03:04:05", "2018-01-02T03:04:05", "2018-01-02T03:04:05.250Z", "2018-01-02T03:04:05+03", "2018-01-02 03:04:05.5-0130", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.lenient, r.strict) for r in df.select(
        "t", parse_event_time(F.col("t")).alias("lenient"), parse_strict_time(F.col("t")).alias("strict")).collect()}
    for t in ["NaN", "NaT", "", "2018-02-30 00:00:00", "02/01/2018"]:
        assert got[t] == (None, None)
    assert got["2018-01-02T03:04:05+03:00"][0] == dt.datetime(2018, 1, 2, 0, 4, 5)
    assert got["2018-01-02T03:04:05+03"] == (dt.datetime(2018, 1, 2, 0, 4, 5), None)
    assert got["2018-01-02 03:04:05.5-0130"][0] == dt.datetime(2018, 1, 2, 4, 34, 5, 500000)
    assert got["2018-01-02T03:04:05+03:00"][1] is None
    assert got["2018-01-02 03:04:05"] == (dt.datetime(2018, 1, 2, 3, 4, 5),) * 2
    assert got["2018-01-02T03:04:05"] == (dt.datetime(2018, 1, 2, 3, 4, 5),) * 2
    assert got["2018-01-02T03:04:05.250Z"][0] == dt.datetime(2018, 1, 2, 3, 4, 5, 250000)


def test_latest_record_wins_and_offset_breaks_ties(spark):
    rows = [_record("o1", _order("o1", status="created"), partition=1, offset=5),
            _record("o1", _order("o1", status="shipped"), partition=1, offset=9),
            _record("o1", _order("o1", status="approved"), partition=0, offset=50)]
    s = silver_orders(to_bronze(_feed(spark, rows))).collect()
    assert [r.order_status for r in s] == ["shipped"]


def test_latest_record_without_customer_drops_the_order(spark):
    rows = [_record("o1", _order("o1", cust="c1"), offset=1, ts=T0),
            _record("o1", _order("o1", cust=None), offset=2, ts=T0 + dt.timedelta(hours=1))]
    assert silver_orders(to_bronze(_feed(spark, rows))).count() == 0


def test_status_folders_round_trip(spark, tmp_path):
    rows = [_record("a", _order("a", status="shipped"), offset=1), _record("b", _order("b", status=""), offset=2),
            _record("c", _order("c", status="NaN"), offset=3)]
    path = str(tmp_path / "silver")
    write_silver(silver_orders(to_bronze(_feed(spark, rows))), path)
    back = {r.order_id: r.order_status for r in read_silver(spark, path).collect()}
    assert back == {"a": "shipped", "b": "", "c": None}


def test_product_dimension_one_row_per_product(spark):
    products = spark.createDataFrame(
        [("p1", "cat_a", "1", "1", "1", "100", "10", "10", "14.0"),
         ("p1", "cat_a", "1", "1", "1", "100", "10", "10", "14.0"),
         ("p2", None, None, None, None, None, None, None, None),
         ("p3", "unknown", None, None, None, "0", None, None, None)],
        "product_id string, product_category_name string, product_name_length string, "
        "product_description_length string, product_photos_qty string, product_weight_g string, "
        "product_length_cm string, product_height_cm string, product_width_cm string")
    cats = spark.createDataFrame([("cat_a", "zeta"), ("cat_a", "alpha"), ("cat_a", "alpha")],
                                 "product_category_name string, product_category_name_english string")
    d = {r.product_id: r for r in gold.dim_product(products, cats).collect()}
    assert len(d) == 3
    assert d["p1"].product_category_name_english == "alpha"
    assert d["p1"].product_width_cm == 14.0
    assert d["p2"].product_category_name_english is None
    assert d["p3"].product_category_name_english is None


def test_date_dimension_weekend(spark):
    silver = spark.createDataFrame(
        [(dt.datetime(2018, 1, 6, 12, tzinfo=UTC),), (dt.datetime(2018, 1, 7, 23, 59, tzinfo=UTC),), (None,)],
        "order_purchase_timestamp timestamp")
    d = {r.date_id: (r.day_of_week, r.is_weekend) for r in gold.dim_date(silver).collect()}
    assert d == {dt.date(2018, 1, 6): (7, True), dt.date(2018, 1, 7): (1, True)}


def test_order_totals(spark):
    silver = spark.createDataFrame(
        [("o1", "c1", "shipped"), ("o2", "c2", "shipped")], "order_id string, customer_id string, order_status string")
    for c in ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date", "kafka_timestamp",
              "ingestion_timestamp"]:
        silver = silver.withColumn(c, F.lit(None).cast("timestamp"))
    silver = silver.withColumn("layer", F.lit("silver"))
    lines = spark.createDataFrame([("o1", "58.90", "1.0"), ("o1", None, None), ("ghost", "5.00", "1.00")],
                                  "order_id string, price string, freight_value string")
    f = {r.order_id: r for r in gold.fact_orders(silver, lines).collect()}
    assert (f["o1"].total_items, f["o1"].total_amount, f["o1"].total_freight) == (2, Decimal("58.90"), Decimal("1.00"))
    assert (f["o2"].total_items, f["o2"].total_amount, f["o2"].total_freight) == (None, None, None)
    assert "ghost" not in f


def test_dense_ids_cover_one_to_n(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("x"))
    ids = sorted(r.id for r in with_dense_id(df, "id").collect())
    assert ids == list(range(1, 1001))


def test_dense_ids_with_many_partitions(spark):
    # More partitions than fit in a literal map: offsets come from a broadcast table.
    df = spark.range(0, 3000, numPartitions=1100).select(F.col("id").alias("x"))
    ids = sorted(r.id for r in with_dense_id(df, "id").collect())
    assert ids == list(range(1, 3001))


def test_an_empty_status_and_none_share_one_row(spark, tmp_path):
    feed = _feed(spark, [_record(o, _order(o, status=s), offset=i) for i, (o, s) in enumerate([("a", ""), ("b", "NaN"), ("c", "Shipped")])])
    feed.write.parquet(str(tmp_path / "order_feed.parquet"))
    got = jobs.silver_status_partition_scan(spark, str(tmp_path)).collect()
    assert sorted(((r.order_status, r.orders) for r in got), key=str) == [("Shipped", 1), (None, 2)]


def test_expired_orders_leave_the_feed_whatever_the_key(spark):
    """Keys that repeat the payload's order, name another one, or stand in for a missing one."""
    from mercato.plans.retention import feed_without

    # Made-up records: message key, order and customer of the payload.
    records = [("o1", "o1", "c1"), ("o2", "o2", "c2"), ("o1", "o2", "c2"), (None, "o2", "c2"), ("o3", None, "c1"), ("o1", None, None), (None, None, "c1"), ("o4", None, None)]
    rows = [(k, json.dumps({"order_id": o, "customer_id": c}), "t", 0, i) for i, (k, o, c) in enumerate(records)]
    feed = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long").selectExpr(
        "cast(key as binary) key", "cast(value as binary) value", "topic", "partition", "offset", "timestamp'2022-01-01' timestamp")
    ids = {"order_id": spark.createDataFrame([("o1",)], "order_id string"), "customer_id": spark.createDataFrame([("c1",)], "customer_id string")}
    kept = feed_without(feed, ids)
    assert kept.columns == feed.columns
    assert sorted((r.offset, r.key and bytes(r.key).decode()) for r in kept.collect()) == [(1, "o2"), (2, None), (3, None), (7, "o4")]
