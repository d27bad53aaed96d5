"""Clean, mix and pack a corpus: five stages over the documents table.

Each stage takes what the one before kept. The result of every stage is a table of its own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mercato.llm import mixing, near_copies, packing, secrets, toxicity
from mercato.llm.staging import staged, table

TOXIC = 0.5
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_columns_aside(stage: Callable) -> Callable:
    """``stage`` on documents with any further columns: these stay in one struct meanwhile, so no name can clash."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        further = [c for c in docs.columns if c not in COLUMNS]
        if not further:
            return stage(spark, docs, sf_dir)
        kept = stage(spark, docs.select(*COLUMNS, F.struct(*(F.col(f"`{c}`") for c in further)).alias("further_columns")), sf_dir)
        return kept.select(*(F.col("further_columns").getField(c).alias(c) if c in further else F.col(c) for c in docs.columns))

    return run_stage


@with_columns_aside
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC``; one without text stays."""
    return docs.where(toxicity.toxicity_of(F.col("text"), toxicity.learn(spark, sf_dir)) < TOXIC)


@with_columns_aside
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id (null last); repeated rows count as copies.

    A row is told apart by all its columns, so different texts stay even if they share an id or have none.
    """
    row = F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    keyed = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), row.alias("hash")))
    kept = near_copies.near_copies(keyed, "_row").where("_row = component_id").select(F.col("_row.hash").alias("_hash")).distinct()
    first = Window.partitionBy("_hash").orderBy("_hash")
    return (docs.withColumn("_hash", row).join(kept, "_hash", "left_semi")
            .withColumn("_n", F.row_number().over(first)).where("_n = 1").select(docs.columns))


@with_columns_aside
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths brought up to date."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@with_columns_aside
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    mixed, _, _ = mixing.mix(docs, F.array("source"))
    return mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
