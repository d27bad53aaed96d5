"""Data-quality checks compiled to Spark aggregates.

A check is (check_type, column, argument). All checks of one table run in one
aggregate over the table, except ``unique``, which needs its own group-by; no
check stops the others. Results are rows of
``(table_name, check_type, column_name, observed, success)`` where observed is
the number of failing rows (the row count for ``row_count``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, functions as F, types as T

RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("observed", T.LongType()),
    T.StructField("success", T.BooleanType()),
])


@dataclass(frozen=True)
class Check:
    check_type: str  # not_null, unique, in_set, row_count
    column: str = "table"
    values: tuple[str, ...] = ()
    # row_count bounds: Columns (or numbers) evaluated against the table's row count
    low: Any = None
    high: Any = None


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(column: str) -> Check:
    return Check("unique", column)


def in_set(column: str, values) -> Check:
    return Check("in_set", column, tuple(values))


def row_count(low, high) -> Check:
    return Check("row_count", "table", low=low, high=high)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def run_checks(table_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """One result row per check, in the order given."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, ch in enumerate(checks):
        c = F.col(ch.column) if ch.column != "table" else None
        if ch.check_type == "not_null":
            fail = c.isNull()
            if isinstance(df.schema[ch.column].dataType, (T.FloatType, T.DoubleType)):
                fail = fail | F.isnan(c)
            aggs.append(F.count_if(fail).alias(f"_c{i}"))
        elif ch.check_type == "in_set":
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(*ch.values)).alias(f"_c{i}"))
    # A global aggregate: a table with no rows still yields its one row.
    base = df.agg(*aggs)
    extra = []
    for i, ch in enumerate(checks):
        if ch.check_type == "unique":
            dup = (df.where(F.col(ch.column).isNotNull()).groupBy(ch.column)
                   .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                   .agg(F.sum("_n")).scalar())
            extra.append(dup.alias(f"_c{i}"))
    if extra:
        base = base.select("*", *extra)
    rows = []
    for i, ch in enumerate(checks):
        if ch.check_type == "row_count":
            observed = F.col("_rows")
            ok = (observed >= _lit(ch.low)) & (observed <= _lit(ch.high))
        else:
            observed = F.coalesce(F.col(f"_c{i}"), F.lit(0))
            ok = observed == 0
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(ch.check_type).alias("check_type"),
                             F.lit(ch.column).alias("column_name"), observed.cast("bigint").alias("observed"),
                             F.coalesce(ok, F.lit(False)).alias("success")))
    return base.select(F.inline(F.array(*rows)))


def summarise(results: DataFrame) -> DataFrame:
    """Checks run, passed and failed per table and overall (table_name 'all')."""
    g = results.rollup("table_name").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(F.col("success")).alias("passed"))
    return g.select(F.coalesce(F.col("table_name"), F.lit("all")).alias("table_name"), "total", "passed",
                    (F.col("total") - F.col("passed")).alias("failed"),
                    (F.col("passed") / F.col("total")).cast("double").alias("success_rate"))


def gate(results: DataFrame) -> DataFrame:
    """One row: checks, failed_checks and passed (checks > 0 and none failed)."""
    g = results.agg(F.count(F.lit(1)).alias("checks"), F.count_if(~F.col("success")).alias("failed_checks"))
    checks = F.col("checks").cast("bigint")
    failed = F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint")
    return g.select(checks.alias("checks"), failed.alias("failed_checks"), ((checks > 0) & (failed == 0)).alias("passed"))


class QualityGateFailed(RuntimeError):
    """Raised when a load must stop because a quality check failed."""


def enforce(results: DataFrame) -> dict:
    """Run the gate; raise :class:`QualityGateFailed` unless every check passed."""
    row = gate(results).collect()[0].asDict()
    if not row["passed"]:
        failed = [r.asDict() for r in results.where(~F.col("success")).collect()]
        raise QualityGateFailed(f"{row['failed_checks']} of {row['checks']} checks failed: {failed}")
    return row
