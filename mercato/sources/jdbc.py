"""Relational warehouse over JDBC: partitioned reads and key-checked appends.

An append first compares the batch's primary keys with the rows already in
the target (read back over the same connection) and with each other; a table
with any violation is not loaded, so a second load of the same data loads
nothing instead of failing halfway. Parents are loaded before children.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.operators.contracts import primary_key_violations
from mercato.session import cut_lineage


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a table, split into ``partitions`` range reads on a numeric column when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
                column_types: str | None = None) -> None:
    """Write over JDBC. Append is the default: overwrite drops the table and its constraints."""
    w = df.write
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, mode=mode, properties=properties)


def checked_append(batch: DataFrame, key: str, existing: DataFrame | None,
                   append: Callable[[DataFrame], None]) -> tuple[int, int]:
    """Append ``batch`` only if no key is NULL, repeated, or already in ``existing``.

    Returns (rows_loaded, key_violations). ``append`` performs the write (for
    example :func:`write_table` bound to a connection).
    """
    frozen = cut_lineage(batch)
    violations = primary_key_violations(frozen, key, existing).count()
    if violations:
        return 0, violations
    append(frozen)
    return frozen.count(), 0


def load_star(tables: dict[str, DataFrame], keys: dict[str, str], read_existing: Callable[[str], DataFrame | None],
              append: Callable[[str, DataFrame], None], order: list[str]) -> DataFrame:
    """Key-checked appends of the star tables in ``order``; one report row per table."""
    rows = []
    spark = next(iter(tables.values())).sparkSession
    for name in order:
        loaded, bad = checked_append(tables[name], keys[name], read_existing(name), lambda df, n=name: append(n, df))
        rows.append((name, int(loaded), int(bad)))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, key_violations bigint")
