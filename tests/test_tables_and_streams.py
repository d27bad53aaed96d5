"""Versioned tables, the clean-order merge and the replay order, on made-up records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from mercato.plans.bronze import to_bronze
from mercato.plans.replay import order_messages
from mercato.schemas import BRONZE, TOPIC_RECORD
from mercato.sources.lake import VersionedTable
from mercato.streaming.upsert import clean_orders, merge_records, state_table

UTC = dt.timezone.utc


def _rec(oid, cust, status, offset, hour):
    c = "null" if cust is None else f'"{cust}"'
    v = f'{{"order_id": "{oid}", "customer_id": {c}, "order_status": "{status}"}}'
    return (bytearray(oid.encode()), bytearray(v.encode()), "shop.orders", 0, offset,
            dt.datetime(2022, 1, 1, hour, tzinfo=UTC))


def test_append_batch_is_idempotent(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "raw"), BRONZE)
    batch = to_bronze(spark.createDataFrame([_rec("o1", "c", "created", 1, 1)], TOPIC_RECORD))
    assert t.append_batch(batch, 0) is True
    assert t.append_batch(batch, 0) is False
    assert t.read().count() == 1
    t.compact(1)
    assert t.current().last_batch == 0 and t.read().count() == 1
    assert t.append_batch(batch, 0) is False


def test_merge_keeps_position_so_late_records_lose(spark, tmp_path):
    t = state_table(spark, str(tmp_path / "state"))
    newer = spark.createDataFrame([_rec("o1", None, "shipped", 5, 3), _rec("o2", "c2", "created", 6, 3)], TOPIC_RECORD)
    older = spark.createDataFrame([_rec("o1", "c1", "created", 1, 1), _rec("o2", "c2", "delivered", 9, 4)], TOPIC_RECORD)
    merge_records(t, to_bronze(newer), buckets=4, batch_id=0)
    merge_records(t, to_bronze(older), buckets=4, batch_id=1)
    merge_records(t, to_bronze(older), buckets=4, batch_id=1)
    got = {r.order_id: r.order_status for r in clean_orders(t).collect()}
    # o1's latest record has no customer, so the older record with one must not bring it back.
    assert got == {"o2": "delivered"}


def test_replay_sends_orders_in_time_order_each_followed_by_its_lines(spark):
    orders = spark.createDataFrame(
        [("o2", "c", "shipped", "2022-01-02 00:00:00"), ("o1", "c", "shipped", "2022-01-01T00:00:00"),
         ("o3", "c", "shipped", "NaN"), ("o1", "c", "shipped", "2022-01-01T00:00:00"), ("", "c", "x", None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    lines = spark.createDataFrame([("o1", "1"), ("o2", "1"), ("o2", "2"), ("ghost", "1")],
                                  "order_id string, order_item_id string")
    run = F.lit("2026-01-01 00:00:00+00:00").cast("timestamp")
    msgs = sorted(order_messages(orders, lines, run_time=run, source="test").collect(), key=lambda r: r.seq)
    assert [r.seq for r in msgs] == list(range(1, len(msgs) + 1))
    kinds = [(r.topic, r.key) for r in msgs]
    assert kinds[:6] == [("shop.orders", "o1"), ("shop.order_items", "o1"), ("shop.orders", "o1"),
                         ("shop.order_items", "o1"), ("shop.orders", "o2"), ("shop.order_items", "o2")]
    assert kinds[6] == ("shop.order_items", "o2")
    assert {k for k in kinds[7:]} == {("shop.orders", "o3"), ("shop.orders", None)}
    first = json.loads(msgs[0].value)
    assert first["ingestion_timestamp"] == "2026-01-01T00:00:00+00:00" and first["source"] == "test"
    assert all(json.loads(m.value).get("order_purchase_timestamp", "x") is None
               for m in msgs if m.key is None)
