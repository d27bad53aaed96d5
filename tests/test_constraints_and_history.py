"""Rejections under table constraints, and versions of snapshots, on made-up rows."""

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from mercato.plans.constrained import with_reasons
from mercato.plans.history import CUSTOMER_DETAILS, customer_versions, orders_with_version
from mercato.sources.tables import read_snapshots


def test_reasons_name_every_broken_rule(spark):
    parent = spark.createDataFrame([("c1",)], "customer_id string")
    orders = spark.createDataFrame([("o1", "c1"), ("o2-long", "c2"), ("o3", None), (None, "c1")], "order_id string, customer_id string")
    got = {r.order_id: r.reasons for r in with_reasons(orders, {"order_id": 5}, ("customer_id", parent)).collect()}
    assert got == {"o1": [], "o2-long": ["order_id is longer than 5", "customer_id has no published row"], "o3": [], None: []}


def replay(rows):
    """Versions by going through the extracts one by one."""
    times = sorted({r.extracted_at for r in rows})
    smallest = lambda group: min((tuple(r[a] for a in CUSTOMER_DETAILS) for r in group), key=lambda t: tuple((v is not None, v or "") for v in t))
    key = lambda r: (r.extracted_at, r.customer_id)
    held = {k: smallest(g) for k, g in groupby(sorted(rows, key=key), key)}
    out, now = [], {}
    for t in times:
        for customer in {c for _, c in held}:
            details = held.get((t, customer))
            if customer in now and now[customer][0] != details:
                out.append((customer, *now[customer], t))
                del now[customer]
            if details and customer not in now:
                now[customer] = (details, t)
    return sorted([*out, *((c, *v, None) for c, v in now.items())], key=str)


def test_versions_match_a_replay_of_all_extracts(spark, data_root):
    snapshots = read_snapshots(spark, f"{data_root}/odd")
    versions = customer_versions(snapshots).collect()
    assert sorted(((r.customer_id, tuple(r[a] for a in CUSTOMER_DETAILS), r.valid_from, r.valid_to) for r in versions), key=str) == replay(snapshots.collect())
    numbers = {}
    for r in sorted(versions, key=lambda r: r.valid_from):
        numbers.setdefault(r.customer_id, []).append(r.version)
    assert all(n == list(range(1, len(n) + 1)) for n in numbers.values())


def test_customers_who_change_back_or_return_get_new_versions(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    rows = [("a", "x", 1), ("a", "x", 2), ("a", "x", 3), ("b", "x", 1), ("b", "x", 3), ("c", "x", 1), ("c", None, 2), ("c", "x", 3), ("d", "x", 2)]
    snapshots = spark.createDataFrame([(i, "p", "0", city, "s", day(n)) for i, city, n in rows], "customer_id string, " + ", ".join(f"{c} string" for c in CUSTOMER_DETAILS) + ", extracted_at timestamp")
    got = [(r.customer_id, r.customer_city, r.valid_from.day, r.valid_to and r.valid_to.day, r.version) for r in customer_versions(snapshots).collect()]
    assert sorted(got, key=str) == sorted([("a", "x", 1, None, 1), ("b", "x", 1, 2, 1), ("b", "x", 3, None, 2), ("c", "x", 1, 2, 1),
                                           ("c", None, 2, 3, 2), ("c", "x", 3, None, 3), ("d", "x", 2, 3, 1)], key=str)


def test_orders_take_the_details_known_at_purchase(spark):
    day = lambda n: dt.datetime(2023, 1, n)
    orders = spark.createDataFrame([("before", "n1", day(1)), ("first", "n1", day(3)), ("later", "n1", day(9)), ("gone", "n1", day(15)), ("untimed", "n1", None), ("nobody", "n2", day(9))],
                                   "order_id string, customer_id string, order_purchase_timestamp timestamp")
    customers = spark.createDataFrame([("n1", "p")], "customer_id string, customer_unique_id string")
    history = spark.createDataFrame([("k2", "p", "old", day(2), day(5)), ("k1", "p", "long", day(2), day(10)), ("k4", "p", "new", day(5), day(10)), ("k3", "p", "newer", day(5), day(10))],
                                    "customer_id string, customer_unique_id string, customer_city string, valid_from timestamp, valid_to timestamp")
    history = history.withColumn("customer_zip_code_prefix", F.lit("0")).withColumn("customer_state", F.lit("s"))
    got = {r.order_id: r.known_customer_id for r in orders_with_version(orders, customers, history).collect()}
    assert got == {"before": None, "first": "k1", "later": "k3", "gone": None, "untimed": None, "nobody": None}
