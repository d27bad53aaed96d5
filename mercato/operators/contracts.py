"""Table contracts a relational warehouse would enforce on insert, checked as
DataFrame operations before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                           relation: str) -> DataFrame:
    """Non-NULL child keys with no parent holding the exact same text.

    A left-anti join on the key; child rows are counted per key before the
    join, so a hot key is one row when it crosses the shuffle.
    """
    keys = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_column).alias("key_value")).where(F.col("key_value").isNotNull())
    return (keys.join(parents, "key_value", "left_anti")
            .select(F.lit(relation).alias("relation"), "key_value", "child_rows"))


def length_violations(table_name: str, df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Per column: values longer than the limit (code points) and the longest length."""
    aggs = []
    for c, n in limits.items():
        ln = F.char_length(F.col(c))
        aggs += [F.count_if(ln > n).alias(f"{c}__v"), F.max(ln).alias(f"{c}__m")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"{c}__v").cast("bigint").alias("violations"),
                              F.col(f"{c}__m").cast("int").alias("max_length")) for c in limits])
    return one.select(F.inline(rows)).where(F.col("violations") > 0)


def primary_key_violations(batch: DataFrame, key: str, target: DataFrame | None = None) -> DataFrame:
    """Rows whose key is NULL, repeated within the batch, or already in ``target``.

    Repeats are found with a partial-aggregated count per key joined back, so
    a very frequent key does not gather in one task.
    """
    repeated = (batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    counted = batch.join(repeated, key, "left")
    flag = F.col(key).isNull() | F.col("_dup").isNotNull()
    if target is not None:
        present = target.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_present", F.lit(True))
        counted = counted.join(present, key, "left")
        flag = flag | F.col("_present").isNotNull()
    return counted.where(flag).select(*batch.columns)


def key_violations(table_name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Natural-key values that are NULL or repeated, with whole-row distinctness.

    One row per repeated key value (parts joined by '|') and one row with a
    NULL key_value when some key part is NULL. ``distinct_rows`` of 1 means the
    repeats are exact copies.
    """
    any_null = F.exists(F.array(*[F.col(c) for c in key_cols]), lambda x: x.isNull()) if len(key_cols) > 1 \
        else F.col(key_cols[0]).isNull()
    kv = F.when(~any_null, F.concat_ws("|", *[F.col(c) for c in key_cols]))
    per_row = df.groupBy(kv.alias("key_value"), *[F.col(c) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_n"))
    g = per_row.groupBy("key_value").agg(F.sum("_n").cast("bigint").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    return (g.where(F.col("key_value").isNull() | (F.col("rows") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "rows", "distinct_rows"))


def conform(df: DataFrame, schema, fill_created_at=None) -> DataFrame:
    """Select ``schema``'s columns by name with its types, as an insert would.

    Missing ``created_at`` is filled from ``fill_created_at`` (the run's clock)
    when given; any other missing column is an error.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at" and fill_created_at is not None:
            cols.append(fill_created_at.cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"column {f.name} is missing")
    return df.select(*cols)
