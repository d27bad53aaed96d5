"""The clean orders stored so that looking up a period, a person, or both reads few files.

Rows are sorted along a space-filling curve over purchase time and person: the bits of both are interleaved, so
each file covers a short period of a few people. An index lists the range of both in every file, and a lookup
opens only the files that can hold its rows. People are placed by a hash, which spreads them evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

TIME, PERSON = "order_purchase_timestamp", "customer_unique_id"
STORED = f"order_id string, {PERSON} string, {TIME} timestamp, order_status string, person_hash bigint"
#: Bits of each column on the curve.
BITS = 16
ROWS_PER_FILE = 2_000_000


def interleaved(a: Column, b: Column) -> Column:
    """The bits of two numbers below 2^``BITS`` in turns, the highest of ``a`` first."""
    place = F.lit(0).cast("long")
    for i in range(BITS):
        for number, at in ((b, 2 * i), (a, 2 * i + 1)):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, i).bitwiseAND(F.lit(1).cast("long")), at))
    return place


def store(orders: DataFrame, target: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``orders`` along the curve to a new folder ``target``, with the index of its files beside it.

    Times are placed evenly between the first and the last hundredth of all times, so that a few wrong dates do
    not crowd the others together. Orders without a time or person are placed first.
    """
    spark = orders.sparkSession
    low, high = orders.agg(F.percentile_approx(F.unix_seconds(TIME), [0.01, 0.99])).first()[0] or (0, 0)
    share = (F.unix_seconds(TIME) - low) / F.lit(max(1, high - low))
    time = F.floor(F.coalesce(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)) * F.lit((1 << BITS) - 1))
    hashed = orders.withColumn("person_hash", F.when(F.col(PERSON).isNotNull(), F.xxhash64(PERSON)))
    person = F.coalesce(F.shiftrightunsigned(F.col("person_hash").bitwiseXOR(F.lit(-1 << 63)), 64 - BITS), F.lit(0).cast("long"))
    (hashed.withColumn("_place", interleaved(time.cast("long"), person)).repartitionByRange("_place").sortWithinPartitions("_place").drop("_place")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(f"{target}/orders"))
    stored = spark.read.schema(STORED).parquet(f"{target}/orders")
    (stored.groupBy("_metadata.file_path", "_metadata.file_size")
     .agg(F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"), F.min("person_hash").alias("first_person"), F.max("person_hash").alias("last_person"))
     .write.parquet(f"{target}/files"))


def find(spark: SparkSession, target: str, lookup: str, start: str | None = None, end: str | None = None, person: str | None = None) -> DataFrame:
    """Orders from ``start`` up to ``end`` (UTC), of ``person``, or both; ``lookup`` names the search.

    What it had to read is added to the table ``reads`` in ``target``.
    """
    files, rows = F.lit(True), F.lit(True)
    if start is not None:
        since, until = (F.lit(f"{t}+00:00").cast("timestamp") for t in (start, end))
        files &= (F.col("last_time") >= since) & (F.col("first_time") < until)
        rows &= (F.col(TIME) >= since) & (F.col(TIME) < until)
    if person is not None:
        place = F.xxhash64(F.lit(person))
        files &= place.between(F.col("first_person"), F.col("last_person"))
        rows &= (F.col("person_hash") == place) & (F.col(PERSON) == person)
    index = spark.read.parquet(f"{target}/files")
    sizes = {f"{name}_bytes": F.sum(size) for name, size in (("read", F.when(files, F.col("file_size")).otherwise(0)), ("stored", F.col("file_size")))}
    (index.agg(F.count_if(files).alias("read_files"), F.count(F.lit(1)).alias("stored_files"), *(v.alias(k) for k, v in sizes.items()))
     .withColumn("lookup", F.lit(lookup)).write.mode("append").parquet(f"{target}/reads"))
    paths = [r.file_path for r in index.where(files).select("file_path").collect()]
    found = spark.read.schema(STORED).parquet(*paths).where(rows) if paths else spark.createDataFrame([], STORED)
    return found.select(F.lit(lookup).alias("lookup"), "order_id", PERSON, TIME, "order_status")


def busiest_person(orders: DataFrame) -> str | None:
    """The person with the most orders; of several the smallest id."""
    counts = orders.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct(-F.col("n"), PERSON))[PERSON]).first()[0]
