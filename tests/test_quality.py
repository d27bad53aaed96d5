"""Quality checks and table contracts on rows made up for the tests."""

from mercato.operators import contracts, quality


def _results(spark, rows, checks, schema="v string"):
    df = spark.createDataFrame(rows, schema)
    return {(r.check_type, r.column_name): (r.observed, r.success)
            for r in quality.run_checks("t", df, checks).collect()}


def test_unique_counts_every_repeated_row(spark):
    r = _results(spark, [("a",), ("a",), ("b",), (None,), (None,)], [quality.unique("v")])
    assert r[("unique", "v")] == (2, False)


def test_in_set_is_case_sensitive_and_ignores_null(spark):
    r = _results(spark, [("shipped",), (None,), ("Shipped",)], [quality.in_set("v", ["shipped"])])
    assert r[("in_set", "v")] == (1, False)


def test_empty_table_fails_only_row_count(spark):
    checks = [quality.not_null("v"), quality.unique("v"), quality.in_set("v", ["x"]), quality.row_count(1, 10)]
    r = _results(spark, [], checks)
    assert [r[k][1] for k in [("not_null", "v"), ("unique", "v"), ("in_set", "v"), ("row_count", "table")]] == \
        [True, True, True, False]


def test_row_count_bounds_are_inclusive(spark):
    rows = [("a",), ("b",)]
    assert _results(spark, rows, [quality.row_count(2, 5)])[("row_count", "table")] == (2, True)
    assert _results(spark, rows, [quality.row_count(0, 2)])[("row_count", "table")] == (2, True)


def test_summary_and_gate(spark):
    res = quality.run_checks("t", spark.createDataFrame([("a",), (None,)], "v string"),
                             [quality.not_null("v"), quality.unique("v")])
    summary = {r.table_name: (r.total, r.passed, r.failed) for r in quality.summarise(res).collect()}
    assert summary == {"t": (2, 1, 1), "all": (2, 1, 1)}
    g = quality.gate(res).collect()[0]
    assert (g.checks, g.failed_checks, g.passed) == (2, 1, False)
    empty = quality.gate(res.where("false")).collect()[0]
    assert (empty.checks, empty.passed) == (0, False)


def test_foreign_key_allows_null_and_flags_unknown(spark):
    child = spark.createDataFrame([("p1",), (None,), ("zz",), ("zz",)], "k string")
    parent = spark.createDataFrame([("p1",)], "k string")
    v = contracts.foreign_key_violations(child, "k", parent, "k", "child.k").collect()
    assert [(r.key_value, r.child_rows) for r in v] == [("zz", 2)]


def test_length_limit_counts_code_points(spark):
    df = spark.createDataFrame([("SP",), ("ABCDEF",), ("ÁÉÍÓÚ",), (None,)], "s string")
    v = contracts.length_violations("t", df, {"s": 5}).collect()
    assert [(r.column_name, r.violations, r.max_length) for r in v] == [("s", 1, 6)]
