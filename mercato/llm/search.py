"""Exact top-k by inner product from sorted lists, without random access.

Vectors are dealt to blocks. A block keeps one sorted list per dimension. For a
query all lists are read from their best end in step. Each vector met has
a lower score bound (unread components at their worst) and an upper one
(unread components no better than the list's present value). Reading stops when
the vectors that can still be among the best k are fewer than the next entries to read
in each list; then their final scores are worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercato.llm.staging import table

SCALE = 1024
TOP = 10
QUERY_EVERY = 100
BLOCK = 8192
QUERIES = 1024
FIRST_READ = 256


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Integer components: floor(scale * x) in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One list per dimension: the row numbers by rising value, and those values."""
    columns = np.ascontiguousarray(vectors.T)
    order = np.argsort(columns, axis=1, kind="stable")
    return order, np.take_along_axis(columns, order, axis=1)


def best_of(query: np.ndarray, order: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Row numbers that contain the k best inner products, ties at the k-th included."""
    n = order.shape[1]
    if n <= k:
        return np.arange(n)
    live = np.flatnonzero(query)
    weight, up = query[live], query[live] > 0
    worst = np.where(up, values[live, 0], values[live, -1]) * weight
    lower, unread = np.full(n, worst.sum()), np.ones((len(live), n), bool)
    read, depth = 0, min(n, FIRST_READ)
    while True:
        for j, d in enumerate(live):
            part = slice(n - depth, n - read) if up[j] else slice(read, depth)
            rows = order[d, part]
            lower[rows] += weight[j] * values[d, part] - worst[j]
            unread[j, rows] = False
        front = np.where(up, values[live, n - depth], values[live, depth - 1]) * weight
        upper = lower + ((front - worst).astype(np.float64) @ unread).astype(np.int64)
        left = np.flatnonzero(upper >= np.partition(lower, n - k)[n - k])
        if len(left) <= depth:  # their final scores cost less than the next step's reads
            return left
        read, depth = depth, min(n, 2 * depth)


def top_k(vectors: DataFrame, queries: Column, k: int = TOP, ident: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``queries`` is true, its ``k`` best other rows by integer inner product.

    Returns query_id, rank, the id and score, all candidates if there are fewer than ``k``;
    ties go to the smaller id. Vectors that are null, empty or not finite take no part;
    a repeated row counts as one; rows of unequal length are compared within their length; an
    empty table gives no rows. Every query meets every block of vectors once.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(ident).isNotNull()).select(
        F.col(ident).alias("id"), scaled(F.col(vector)).alias("v"), F.coalesce(queries, F.lit(False)).alias("q"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, lots = -(-n // BLOCK) or 1, -(-asked // QUERIES) or 1
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.select(deal(blocks).alias("block"), every(lots).alias("lot"), "id", "v")
    wanted = rows.where("q").select(every(blocks).alias("block"), deal(lots).alias("lot"), "id", "v")

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        candidates, asked = by_length(candidates), by_length(asked)
        for dims, (query_ids, query_rows) in asked.items():
            if dims in candidates:
                ids, rows = candidates[dims]
                order, values = sorted_lists(rows)
                for q, x in zip(query_ids.tolist(), query_rows):
                    near = best_of(x, order, values, k + 1)
                    score = rows[near] @ x
                    best = [j for j in np.lexsort((ids[near], -score))[:k + 1] if ids[near[j]] != q][:k]
                    found += [(q, int(ids[near[j]]), int(score[j])) for j in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    near = held.groupBy("block", "lot").cogroup(wanted.groupBy("block", "lot")).applyInArrow(
        search, "query_id long, id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(ident), "score"))


def by_length(rows: pa.Table, kind=np.int64) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix of the vectors of each length; repeated ids once."""
    lists = rows.column("v").combine_chunks()
    ids, offsets = rows.column("id").to_numpy(), lists.offsets.to_numpy()
    flat, sizes = lists.values.to_numpy(zero_copy_only=False).astype(kind), np.diff(offsets)
    out = {}
    for dims in np.unique(sizes).tolist():
        some = np.flatnonzero(sizes == dims)
        some = some[np.unique(ids[some], return_index=True)[1]]
        out[dims] = ids[some], flat[offsets[some][:, None] + np.arange(dims)]
    return out


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
