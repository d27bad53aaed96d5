"""Jobs that write tables: silver rewrite, quarantines, the validated star refresh."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from mercato.functions.timeparse import parse_strict_time
from mercato.operators import quality
from mercato.operators.contracts import conform
from mercato.plans import checks, silver as silver_plans
from mercato.schemas import STAR_COLUMNS, STAR_TABLES
from mercato.session import cut_lineage


def refresh_silver(bronze: DataFrame, path: str) -> dict:
    """Rewrite the clean order table from the whole raw table; return the row counts.

    The counts are recorded by observations on the same job that writes the
    table, so the audit costs no extra pass over the raw data.
    """
    landed = Observation("landed")
    kept = Observation("kept")
    parsed = silver_plans.parse_orders(bronze).observe(
        landed, F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("order_id").isNull()).alias("no_order_id_rows"))
    latest = silver_plans.latest_orders(parsed).observe(
        kept, F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.col("customer_id").isNull()).alias("dropped_no_customer"))
    clean = latest.where(F.col("customer_id").isNotNull()).withColumn("layer", F.lit("silver")) \
        .select(*silver_plans.SILVER_COLUMNS)
    silver_plans.write_silver(clean, path)
    a, b = landed.get, kept.get
    return {
        "landed_rows": a["landed_rows"], "no_order_id_rows": a["no_order_id_rows"],
        "after_dedup": b["after_dedup"],
        "duplicates_removed": a["landed_rows"] - a["no_order_id_rows"] - b["after_dedup"],
        "dropped_no_customer": b["dropped_no_customer"],
        "written_rows": b["after_dedup"] - b["dropped_no_customer"],
    }


def write_audit(spark: SparkSession, counts: dict, path: str) -> DataFrame:
    """Store one refresh's counts next to the table and read them back."""
    cols = ["landed_rows", "no_order_id_rows", "after_dedup", "duplicates_removed",
            "dropped_no_customer", "written_rows"]
    spark.createDataFrame([tuple(int(counts[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols)) \
        .coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def quarantine_rejects(bronze: DataFrame, path: str) -> None:
    """Write raw records whose payload yields no order to the quarantine folder."""
    silver_plans.parse_rejects(bronze).write.parquet(path)


def typed_order_scan(order_extract: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Split the order extract on a strictly typed purchase time.

    Valid rows are written with the purchase time typed; the others, unchanged,
    to the quarantine table. One pass: the split column is computed once and
    both outputs are written from a checkpointed frame.
    """
    tagged = cut_lineage(order_extract.withColumn("_ts", parse_strict_time(F.col("order_purchase_timestamp"))))
    cols = [c for c in order_extract.columns]
    good = tagged.where(F.col("_ts").isNotNull()).select(
        *[F.col("_ts").alias(c) if c == "order_purchase_timestamp" else F.col(c) for c in cols])
    good.write.parquet(good_path)
    tagged.where(F.col("_ts").isNull()).select(*cols).write.parquet(quarantine_path)


def refresh_warehouse(spark: SparkSession, silver: DataFrame, build_star: Callable[[DataFrame], dict[str, DataFrame]],
                      expected_orders: float, expected_customers: float, target: str,
                      raise_on_failure: bool = False) -> DataFrame:
    """Build, validate and publish the clean table and the star schema as one version.

    The clean table is staged first (a folder readers cannot see); the star
    tables are built from that staged copy by ``build_star``, so the raw
    feed is parsed once. Each candidate is written once, parents before
    children, and the ten checks run on the staged tables. Only when all pass
    does one manifest commit make every table visible at once; otherwise the
    staged folders are removed and every published table stays as it was (the
    report says ``published = false``, or the job raises with
    ``raise_on_failure``). A rerun publishes a new version, never appends.
    """
    from mercato.sources.lake import VersionedTable

    warehouse = VersionedTable(spark, target, schema=None)
    staged = {"silver_orders": warehouse.stage(silver_plans.by_status(silver), "silver_orders", partition_by="order_status")}
    star = build_star(silver_plans.read_silver(spark, f"{target}/{staged['silver_orders']}"))
    for name in STAR_TABLES:  # dimensions before facts
        staged[name] = warehouse.stage(conform(star[name], T.StructType.fromDDL(STAR_COLUMNS[name])), name)
    candidate = {name: spark.read.parquet(f"{target}/{staged[name]}") for name in STAR_TABLES}
    suite = checks.quality_suite(candidate["fact_orders"], candidate["dim_customer"],
                                 expected_orders, expected_customers)
    outcome = quality.gate(suite).collect()[0]
    published = bool(outcome["passed"])
    # All six row counts in one job.
    counted = [candidate[n].select(F.lit(n).alias("table_name")) for n in STAR_TABLES]
    counts = {r["table_name"]: r["n"] for r in reduce(DataFrame.unionByName, counted)
              .groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    if published:
        warehouse.publish(staged)
    else:
        warehouse.discard(list(staged.values()))
        if raise_on_failure:
            raise quality.QualityGateFailed(f"quality gate failed: {outcome['failed_checks']} checks failed")
    rows = [(name, int(counts.get(name, 0)), published) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, published boolean")


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The published version of one warehouse table."""
    from mercato.sources.lake import VersionedTable

    return VersionedTable(spark, target, schema=None).read_part(name)
