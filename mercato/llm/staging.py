"""Read input tables and keep intermediate results in the session's shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

from mercato.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def few_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from the driver. Arrow carries it, so executors start no Python workers to read it."""
    kind = T.StructType.fromDDL(schema)
    return spark.createDataFrame(pa.table([pa.array([r[i] for r in rows]) for i in range(len(kind))], names=kind.names), kind)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps then start from the files, whichever executors are lost.
    """
    path = f"{checkpoint_root(df.sparkSession)}/mercato/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
