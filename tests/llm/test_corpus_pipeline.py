"""The whole pipeline, with columns whose names its operators use themselves."""

from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm.staging import staged

CLASHING = ["_score", "_key", "_rules", "secrets", "_hash", "_n", "_row", "_size", "_copies", "_copy", "_pattern", "component_id", "node", "further_columns"]


def test_further_columns_change_nothing_and_stay(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select(*(F.lit(f"kept {c}").alias(c) for c in CLASHING), "*")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        assert docs.where(F.col("secrets") != "kept secrets").isEmpty() and not docs.isEmpty()
    pieces = [sorted(map(str, df.select("doc_id", "start", "length", "ids_crc32").collect()))
              for df in (corpus_pipeline.STAGES[-1][1](spark, docs, folder), corpus_pipeline.run(spark, folder))]
    assert pieces[0] == pieces[1]


def test_stages_on_an_empty_table(spark, data_root):
    none = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, f"{data_root}/sf0.001").count() == 0
