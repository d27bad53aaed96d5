"""Properties checked on generated rows (Hypothesis)."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from mercato.functions.payload import parse_order_payload
from mercato.operators.dedup import latest_per_key
from mercato.plans.replay import order_messages

keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.integers(0, 5), st.integers(0, 3), st.integers(0, 1000)), min_size=0, max_size=40)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows, st.integers(1, 5))
def test_latest_per_key_is_idempotent_and_ignores_partitioning(spark, data, parts):
    # (key, time, partition, offset): offsets are unique so the latest row is well defined.
    data = [(k, t, p, i * 1000 + o) for i, (k, t, p, o) in enumerate(data)]
    df = spark.createDataFrame(data, "k string, t int, p int, o long")
    order = ["t", "p", "o"]
    once = latest_per_key(df, ["k"], order)
    twice = latest_per_key(once, ["k"], order)
    spread = latest_per_key(df.repartition(parts), ["k"], order)
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, spread.collect()), key=repr)
    expected = {}
    for r in data:
        if r[0] not in expected or r[1:] > expected[r[0]][1:]:
            expected[r[0]] = r
    assert a == sorted(expected.values(), key=repr)


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


@SLOW
@given(st.lists(st.tuples(text, text, text), min_size=1, max_size=10))
def test_parsing_undoes_encoding(spark, orders):
    df = spark.createDataFrame([(f"o{i}", c, s, "2022-01-01 00:00:00") for i, (c, s, _) in enumerate(orders)],
                               "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    lines = spark.createDataFrame([], "order_id string, order_item_id string")
    msgs = order_messages(df, lines, run_time=F.lit("2026-01-01 00:00:00+00:00").cast("timestamp"))
    p = parse_order_payload(F.col("value"))
    back = {r.order_id: (r.customer_id, r.order_status)
            for r in msgs.select(p.getField("order_id").alias("order_id"), p.getField("customer_id").alias("customer_id"),
                                 p.getField("order_status").alias("order_status")).collect()}
    for i, (c, s, _) in enumerate(orders):
        # The producer's missing-value tokens read back as missing by design.
        expect = tuple(None if v in ("NaN", '"NaN"') else v for v in (c, s))
        assert back[f"o{i}"] == expect
    for m in msgs.collect():
        json.loads(m.value)
