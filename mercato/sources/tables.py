"""Scans of the raw extracts and of the order topic landed as records.

Each extract is stored column for column as text. Readers take the folder that
holds the tables and select columns by name, so a reordered or widened file
still binds correctly; Catalyst prunes unread columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.schemas import EXTRACT_COLUMNS, TOPIC_RECORD, extract_schema


EXTRACT_FORMAT = "mercato.extract.format"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract as text columns, in the extract's own column order.

    Extracts are Parquet, or header CSV where the session sets ``EXTRACT_FORMAT`` to csv.
    """
    if spark.conf.get(EXTRACT_FORMAT, "parquet") == "csv":
        return read_csv_extract(spark, f"{folder.rstrip('/')}/{name}.csv", name)
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(c).cast("string").alias(c) for c in EXTRACT_COLUMNS[name]])


def read_snapshots(spark: SparkSession, folder: str, name: str = "customer_snapshots") -> DataFrame:
    """Successive customer extracts in one table: the extract's text columns and ``extracted_at``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(c).cast("string").alias(c) for c in EXTRACT_COLUMNS["customer_extract"]], F.col("extracted_at").cast("timestamp").alias("extracted_at"))


def read_feed(spark: SparkSession, folder: str, name: str = "order_feed") -> DataFrame:
    """The order topic's landed records, in Kafka record layout."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_RECORD.fields])


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A header CSV extract with every column as text; an empty field is NULL.

    Columns bind by header name, not position. Quoted values may hold commas,
    doubled quotes and line breaks, so a file is read by one task: deliver large extracts in several files.
    """
    df = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in EXTRACT_COLUMNS[name]])


def feed_files_glob(folder: str, name: str = "order_feed") -> str:
    """A glob naming exactly the landed feed file(s), usable as a file-stream source.

    File stream sources take a folder or a glob; a one-character class turns
    the table's file name into a glob without matching anything else.
    """
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_extract_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract rows as a stream: each Parquet file that appears under ``path`` (a folder or a glob) is read once."""
    reader = spark.readStream.schema(extract_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
