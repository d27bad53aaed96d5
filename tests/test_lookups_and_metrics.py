"""Order lookups, load metrics and name repair on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import load_metrics, order_lookup, places
from mercato.sources.tables import read_snapshots


def test_lookups_read_few_files_and_miss_nothing(spark, tmp_path):
    rng = random.Random(7)
    day = lambda: dt.datetime(2022, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 365))
    rows = [(f"o{i}", f"p{rng.randrange(300)}", day() if i % 50 else None, "shipped") for i in range(6000)] + [("far", None, dt.datetime(1970, 1, 1), None)]
    orders = spark.createDataFrame(rows, f"order_id string, {order_lookup.PERSON} string, {order_lookup.TIME} timestamp, order_status string")
    target = str(tmp_path / "orders")
    order_lookup.store(orders, target, rows_per_file=60)
    start, end = "2022-03-01 00:00:00", "2022-03-15 00:00:00"
    in_period = lambda r: r[2] and dt.datetime(2022, 3, 1) <= r[2] < dt.datetime(2022, 3, 15)
    for name, by, keep in (("period", {"start": start, "end": end}, in_period), ("person", {"person": "p7"}, lambda r: r[1] == "p7"),
                           ("both", {"start": start, "end": end, "person": "p7"}, lambda r: in_period(r) and r[1] == "p7"), ("none", {"person": "nobody"}, lambda r: False)):
        assert {r.order_id for r in order_lookup.find(spark, target, name, **by).collect()} == {r[0] for r in rows if keep(r)}
    share = {r.lookup: r.read_bytes / r.stored_bytes for r in spark.read.parquet(f"{target}/reads").collect()}
    assert share["period"] < 0.25 and share["person"] < 0.25 and share["both"] < 0.05


def test_load_metrics_added_one_by_one_equal_all_at_once(spark, data_root, tmp_path):
    loads = read_snapshots(spark, f"{data_root}/odd")
    columns, target = ["customer_city", "customer_zip_code_prefix"], str(tmp_path / "metrics")
    for until in ("2023-06-15", "2023-06-15", "2023-08-15", "2024-01-01"):
        load_metrics.record_new_loads(spark, loads.where(F.col("extracted_at") < until), columns, "extracted_at", target)
    got = {(r.extracted_at, r.column_name): (r.rows, r.missing, r.distinct_values, r.distinct_to_date) for r in load_metrics.metric_history(spark, target).collect()}
    rows = loads.collect()
    times = sorted({r.extracted_at for r in rows})
    assert set(got) == {(t, c) for t in times for c in columns}
    for (t, c), (n, missing, distinct, to_date) in got.items():
        now, so_far = [r[c] for r in rows if r.extracted_at == t], {r[c] for r in rows if r.extracted_at <= t} - {None}
        assert (n, missing) == (len(now), now.count(None))
        assert abs(distinct - len(set(now) - {None})) <= 0.05 * distinct and abs(to_date - len(so_far)) <= 0.05 * to_date


def test_neighbours_match_brute_force(spark):
    rng = random.Random(3)
    names = {"", "a", "ã"} | {"".join(rng.choices("ab ã", k=rng.randrange(1, 6))) for _ in range(150)}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = places.neighbour_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in names for b in names if one_edit(a, b))


def test_estimated_metrics_of_the_whole_table(spark, data_root):
    got = jobs.quality_metric_history(spark, f"{data_root}/sf0.001")
    assert got.count() == 20 and got.where("distinct_to_date < distinct_values * 0.95").count() == 0
