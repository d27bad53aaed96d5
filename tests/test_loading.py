"""Key-checked appends, primary-key violations and schema conformance on made-up rows.

The target here is a Parquet folder standing in for a database table.
"""

import datetime as dt

from pyspark.sql import functions as F, types as T

from mercato.operators.contracts import conform, primary_key_violations
from mercato.sources.jdbc import load_star


def test_primary_key_violations(spark):
    batch = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "k string")
    target = spark.createDataFrame([("c",)], "k string")
    bad = sorted((r.k or "") for r in primary_key_violations(batch, "k", target).collect())
    assert bad == ["", "a", "a", "c"]


def test_second_load_of_same_data_loads_nothing(spark, tmp_path):
    dims = {"dim_x": spark.createDataFrame([("a",), ("b",)], "x_id string"),
            "fact_y": spark.createDataFrame([(1, "a"), (2, "b")], "id long, x_id string")}
    keys = {"dim_x": "x_id", "fact_y": "id"}

    def path(name):
        return str(tmp_path / name)

    def existing(name):
        try:
            return spark.read.parquet(path(name))
        except Exception:
            return None

    def append(name, df):
        df.write.mode("append").parquet(path(name))

    first = {r.table_name: (r.rows_loaded, r.key_violations)
             for r in load_star(dims, keys, existing, append, ["dim_x", "fact_y"]).collect()}
    assert first == {"dim_x": (2, 0), "fact_y": (2, 0)}
    second = {r.table_name: (r.rows_loaded, r.key_violations)
              for r in load_star(dims, keys, existing, append, ["dim_x", "fact_y"]).collect()}
    assert second == {"dim_x": (0, 2), "fact_y": (0, 2)}
    assert spark.read.parquet(path("dim_x")).count() == 2


def test_conform_casts_by_name_and_fills_clock(spark):
    df = spark.createDataFrame([("1", "x")], "n string, s string")
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("created_at", T.TimestampType())])
    clock = F.lit(dt.datetime(2026, 1, 1))
    r = conform(df, schema, clock).collect()[0]
    assert (r.s, r.n, r.created_at) == ("x", 1, dt.datetime(2026, 1, 1))
