"""Publish the star schema under the limits a database would enforce, without failing the load.

A row is rejected when a text is longer than its column allows, or when it refers to a row that was not
published. Parents come first, so a rejected customer takes its orders and their lines along.
Rejected rows are kept beside the tables, with every reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from mercato.operators.contracts import conform
from mercato.schemas import LENGTH_LIMITS, STAR_COLUMNS, STAR_TABLES
from mercato.session import cut_lineage
from mercato.sources.lake import VersionedTable

#: Column and parent table of each enforced reference. The parent's key has the same name.
REFERENCES = {"fact_orders": ("customer_id", "dim_customer"), "fact_order_items": ("order_id", "fact_orders")}


def with_reasons(candidates: DataFrame, limits: dict[str, int], reference: tuple[str, DataFrame] | None = None) -> DataFrame:
    """``candidates`` with an array ``reasons``, empty for rows that break no rule.

    ``reference`` is a column and the parent table, which holds each key once. A NULL reference is allowed.
    """
    broken = [F.when(F.char_length(c) > n, F.lit(f"{c} is longer than {n}")) for c, n in limits.items()]
    columns = candidates.columns
    if reference:
        key, parent = reference
        candidates = candidates.join(parent.select(key, F.lit(True).alias("_known")), key, "left")
        broken.append(F.when(F.col(key).isNotNull() & F.col("_known").isNull(), F.lit(f"{key} has no published row")))
    reasons = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return candidates.select(*columns, reasons.alias("reasons"))


def rejected(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The quarantine of one star table, as of the last refresh."""
    return VersionedTable(spark, target, schema=None).read_part(f"rejected_{name}")


def refresh(spark: SparkSession, star: dict[str, DataFrame], target: str) -> DataFrame:
    """Replace the tables in ``target`` by the valid rows of ``star``, all at once; return row counts per table.

    ``rows_before`` is what the target held before, 0 for a new one. Both the tables and their quarantines
    are replaced, so nothing piles up over runs.
    """
    warehouse = VersionedTable(spark, target, schema=None)
    earlier = warehouse.current()
    staged, candidates, published = {}, {}, {}
    for name in STAR_TABLES:  # parents before children
        column, parent = REFERENCES.get(name, (None, None))
        rows = conform(star[name], T.StructType.fromDDL(STAR_COLUMNS[name]))
        checked = cut_lineage(with_reasons(rows, LENGTH_LIMITS.get(name, {}), (column, published[parent]) if parent else None))
        candidates[name] = checked.count()
        staged[name] = warehouse.stage(checked.where(F.size("reasons") == 0).drop("reasons"), name)
        staged[f"rejected_{name}"] = warehouse.stage(checked.where(F.size("reasons") > 0), f"rejected_{name}")
        published[name] = spark.read.parquet(f"{target}/{staged[name]}")
    now = warehouse.publish(staged)
    counts = [(name, warehouse.read_part(name, earlier).count() if name in earlier.parts else 0, candidates[name],
               warehouse.read_part(f"rejected_{name}", now).count(), warehouse.read_part(name, now).count()) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, candidate_rows bigint, rejected_rows bigint, published_rows bigint")
