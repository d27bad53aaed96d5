"""Draw the documents whose wording is closest to a target collection, with chance in proportion to the likeness.

Words fall into ``BUCKETS`` hash buckets, and a bucket's gain is the log ratio of its share in the target texts
to its share in the documents. A document's weight is the sum of its words' gains. With a random number from the
Gumbel distribution added to each weight, the highest sums are a sample without replacement by weight.
The random number comes from the document's id, so a rerun draws the same documents.

Bucket counts and gains are arrays of fixed length; the ranking is a distributed radix sort of narrow rows.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.llm.folding import DIGITS, LETTERS, folding, terms_of
from mercato.llm.radix import ranked
from mercato.llm.staging import staged, table

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: Features whose buckets a task remembers.
REMEMBERED = 500_000
_TABLE = folding(LETTERS + DIGITS)
_LAST = (1 << 63) - 1


class Buckets(dict):
    """The bucket of a feature, remembered once worked out."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % BUCKETS
        return found


def feature_buckets(text: bytes | None, longest: int, buckets: Buckets) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = terms_of(text, _TABLE)
    features = words
    if longest > 1:
        features = [b" ".join(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(buckets.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, text: str, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, buckets = np.zeros(BUCKETS, np.int64), Buckets()
        for batch in batches:
            for t in batch.column(0):
                total += np.bincount(feature_buckets(t.as_py(), longest, buckets)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in found.collect():  # one row per bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the source, in whole thousandths."""
    s_total, t_total = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_total + BUCKETS) / ((s + 1.0) * (t_total + BUCKETS))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def luck(ident: object, seed: int) -> int:
    """A number from the Gumbel distribution in whole thousandths, fixed by seed and id."""
    h = int(hashlib.sha256(f"{seed}:{'' if ident is None else ident}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, ident: str = "doc_id", text: str = "text", longest: int = LONGEST,
             least: int = LEAST_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Each document's id, ``n_features``, ``weight``, ``score`` and ``rank``; the rank is null for documents not drawn.

    ``ident`` is a whole-number column of ``docs``; ``target`` holds texts in a column of the same name ``text``. Of the
    documents with at least ``least`` words, ``percent`` percent are drawn, rounded down: those with the highest
    scores, ties to the smaller id and rows without an id last. Null and empty texts have no features and
    weight 0. Repeated rows count and rank one by one; an empty table gives no rows. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, text, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            rows = []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words, found = feature_buckets(t.as_py(), longest, buckets)
                weight = int(gains[found].sum())
                rows.append((i, n_words >= least, len(found), weight, weight + luck(i, seed)))
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                             names=["ident", "fit", "n_features", "weight", "score"])

    scored = staged(docs.select(F.col(ident).cast("long"), F.col(text).cast("binary"))
                    .mapInArrow(weigh, "ident long, fit boolean, n_features long, weight long, score long"), "weights")
    fit = scored.where("fit").withColumn("_high", -F.col("score")).withColumn("_id", F.coalesce("ident", F.lit(_LAST)))
    drawn = percent * fit.count() // 100
    columns = [F.col("ident").alias(ident), "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked(fit, ["_high", "_id"]).select(*columns, rank).unionByName(
        scored.where("NOT fit").select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that reads most like the benchmark's texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
