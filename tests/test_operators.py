"""Custom operators against brute-force answers on small frames built by the tests."""

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators.scan import exclusive_running_max, global_running_total, sequence_in_groups
from mercato.operators.sketches import frequent_items


def test_global_running_total_matches_sorted_prefix_sums(spark):
    rng = random.Random(3)
    rows = [(f"k{i:04d}", Decimal(rng.randint(0, 5000)) / 100) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,2)").repartition(6)
    out = global_running_total(df, [F.col("v").desc(), F.col("k")], "v", rank_name="rank", total_name="cum")
    got = [(r.rank, r.k, r.cum) for r in out.orderBy("rank").collect()]
    expected, run = [], Decimal(0)
    for i, (k, v) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])), start=1):
        run += v
        expected.append((i, k, run))
    assert got == expected


def test_sequence_in_groups_matches_per_group_numbering(spark):
    rng = random.Random(5)
    # One hot group holding a third of the rows, plus many small ones and tied times.
    rows = [("hot" if i % 3 == 0 else f"g{rng.randint(0, 40)}", rng.randint(0, 200), f"id{i:05d}") for i in range(900)]
    df = spark.createDataFrame(rows, "g string, t int, id string")
    out = sequence_in_groups(df, ["g"], ["t", "id"], F.floor(F.col("t") / 10), "t", "seq", "prev")
    got = {r.id: (r.seq, r.prev) for r in out.collect()}
    by_group = {}
    for g, t, i in rows:
        by_group.setdefault(g, []).append((t, i))
    expected = {}
    for g, items in by_group.items():
        items.sort()
        for n, (t, i) in enumerate(items, start=1):
            expected[i] = (n, items[n - 2][0] if n > 1 else None)
    assert got == expected


def test_exclusive_running_max(spark):
    rng = random.Random(9)
    rows = [(p, o, rng.randint(0, 1000)) for p in range(3) for o in range(300)]
    df = spark.createDataFrame(rows, "p int, o int, v int")
    out = exclusive_running_max(df, ["p"], "o", F.floor(F.col("o") / 37), "v", "hw")
    got = {(r.p, r.o): r.hw for r in out.collect()}
    for p in range(3):
        best = None
        for o in range(300):
            assert got[(p, o)] == best
            v = rows[p * 300 + o][2]
            best = v if best is None else max(best, v)


def test_frequent_items_guarantees(spark):
    rng = random.Random(11)
    items = [f"p{min(int(rng.paretovariate(1.2)), 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(5)
    phi = 0.01
    got = {r.item: r.est_units for r in frequent_items(df, "item", phi).collect()}
    counts, n = Counter(items), len(items)
    for item, c in counts.items():
        if c >= phi * n:
            assert item in got
    for item, est in got.items():
        assert counts[item] >= 0.9 * phi * n
        assert abs(est - counts[item]) <= 0.1 * phi * n
