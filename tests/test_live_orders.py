"""The order fact and the stall alerts kept by streams, however their input is cut and restarted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.schemas import TOPIC_RECORD
from mercato.sources.tables import read_extract_stream
from mercato.streaming.ingest import read_topic_stream
from mercato.streaming.order_facts import fact_table, order_facts, start_order_facts
from mercato.streaming.stalls import stalled_orders, start_stall_watch, stays_table
from tests.compare import diff, rows_of_spark

CLOCKS = {"ingestion_timestamp", "created_at"}


@pytest.mark.parametrize("lines_first", [True, False])
def test_order_facts_equal_the_batch_table_after_each_restart(spark, data_root, tmp_path, lines_first):
    folder = f"{data_root}/odd"
    feed, lines = (spark.read.parquet(f"{folder}/{n}.parquet").withColumn("_part", F.pmod(F.hash("*"), F.lit(3))) for n in ("order_feed", "order_line_extract"))
    table = fact_table(spark, str(tmp_path / "fact"))
    # Deliveries of (feed parts, line parts); repeated rows land in the same part.
    cuts = [([], [0, 1]), ([0], []), ([1, 2], [2])] if lines_first else [([0, 1, 2], []), ([], [0]), ([], [1, 2])]
    (tmp_path / "feed").mkdir()
    (tmp_path / "lines").mkdir()
    for n, (feed_parts, line_parts) in enumerate([*cuts, ([], [])]):
        for df, parts, name in ((feed, feed_parts, "feed"), (lines, line_parts, "lines")):
            for part in parts:
                df.where(F.col("_part") == part).drop("_part").write.parquet(str(tmp_path / name / f"{n}-{part}"))
        records = read_topic_stream(spark, str(tmp_path / "feed/*"), fmt="parquet", max_files_per_trigger=2)
        stream = read_extract_stream(spark, str(tmp_path / "lines/*"), "order_line_extract", max_files_per_trigger=2)
        start_order_facts(records, stream, table, str(tmp_path / "checkpoint"), buckets=4, available_now=True).awaitTermination()
    got, want = order_facts(table), jobs.fact_orders(spark, folder)
    columns = [c for c in want.columns if c not in CLOCKS]
    assert got.schema.simpleString() == want.schema.simpleString()
    assert not diff(rows_of_spark(got, columns), rows_of_spark(want, columns))


def record(order, status, day, offset):
    at = dt.datetime(2022, 1, day, tzinfo=dt.timezone.utc)
    value = f'{{"order_id": "{order}", "order_status": "{status}"}}' if order else "not JSON"
    return (None, bytearray(value.encode()), "shop.orders", 0, offset, at)


def test_late_records_withdraw_and_split_alerts(spark, tmp_path):
    table = stays_table(spark, str(tmp_path / "stays"))

    def alerts_after(n, rows):
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(str(tmp_path / f"feed/{n}"))
        start_stall_watch(read_topic_stream(spark, str(tmp_path / "feed/*"), fmt="parquet"), table, str(tmp_path / "checkpoint"), 4, available_now=True).awaitTermination()
        return {(r.order_id, r.order_status, r.entered_at.day, r.left_at and r.left_at.day, r.waiting_hours) for r in stalled_orders(table).collect()}

    assert alerts_after(1, [record("a", "created", 1, 1), record("b", "shipped", 2, 2)]) == set()
    # A record without an order moves the clock; "b" has waited exactly eight days, "a" nine.
    assert alerts_after(2, [record(None, None, 10, 9)]) == {("a", "created", 1, None, 216.0), ("b", "shipped", 2, None, 192.0)}
    # "a" had moved on in time; "b" turns out to have been delivered in between, then shipped again.
    assert alerts_after(3, [record("a", "approved", 3, 3), record("a", "approved", 3, 3), record("b", "delivered", 4, 4), record("b", "shipped", 5, 5)]) == set()
    assert alerts_after(4, [record("a", "delivered", 20, 20)]) == {("a", "approved", 3, 20, 408.0), ("b", "shipped", 5, None, 360.0)}
