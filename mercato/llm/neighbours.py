"""Approximate nearest neighbours by inner product on robustly pruned graphs.

Vectors are dealt to shards. In each shard points are added to a directed graph
in batches: a greedy search of the graph so far proposes neighbours, and pruning
drops a proposal that lies clearly closer to a kept neighbour than to the
point itself, which keeps edges in diverse directions. Queries run a beam search
over every shard's graph; what it finds is scored again exactly and merged.

An extra component makes all vectors of a shard equally long, so the
nearest point of the graph is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercato.llm.search import by_length, usable
from mercato.llm.staging import staged, table

TOP = 20
QUERY_EVERY = 20
SHARD = 8192
QUERIES = 1024
DEGREE = 24
BUILD_BEAM = 40
SEARCH_BEAM = 96
RELAX = 1.2
BATCH = 512
SEED = 7


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``width`` nearest points met (-1 where fewer), and their inner products, best first."""
    m = len(queries)
    seen = np.zeros((m, len(points) + 1), bool)
    seen[:, [start, -1]] = True  # row -1 stands for no neighbour
    ids = np.full((m, width), -1, np.int32)
    score = np.full((m, width), -np.inf, np.float32)
    done = np.ones((m, width), bool)
    ids[:, 0], score[:, 0], done[:, 0] = start, queries @ points[start], False
    live = np.arange(m)
    while len(live := live[~done[live].all(axis=1)]):
        at = np.argmin(done[live], axis=1)
        done[live, at] = True
        new = graph[ids[live, at]]
        fresh = ~seen[live[:, None], new]
        seen[live[:, None], new] = True
        s = np.matmul(points[new], queries[live][:, :, None])[:, :, 0]
        s[~fresh] = -np.inf
        all_s = np.concatenate([score[live], s], axis=1)
        best = np.argsort(-all_s, axis=1)[:, :width]
        pick = lambda old, more: np.take_along_axis(np.concatenate([old[live], more], axis=1), best, axis=1)
        ids[live], done[live], score[live] = pick(ids, np.where(fresh, new, -1)), pick(done, ~fresh), np.take_along_axis(all_s, best, axis=1)
    return ids, score


def prune(points: np.ndarray, owner: np.ndarray, options: np.ndarray, degree: int = DEGREE, relax: float = RELAX) -> np.ndarray:
    """Diverse neighbours of each owner out of its options (-1: none)."""
    options = np.where(options == owner[:, None], -1, options)
    options = np.sort(options, axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    near = points[options]
    far = 2 * (points[0] @ points[0]) - 2 * np.matmul(near, points[owner][:, :, None])[:, :, 0]  # all are equally long
    far[options < 0] = np.inf
    order = np.argsort(far, axis=1)
    options, far = np.take_along_axis(options, order, axis=1), np.take_along_axis(far, order, axis=1)
    near = np.take_along_axis(near, order[:, :, None], axis=1)
    between = 2 * (points[0] @ points[0]) - 2 * np.matmul(near, near.transpose(0, 2, 1))
    alive, rows, kept = np.isfinite(far), np.arange(len(owner)), np.full((len(owner), degree), -1, np.int32)
    for i in range(degree):
        at = np.argmax(alive, axis=1)
        some = alive[rows, at]
        if not some.any():
            break
        kept[some, i] = options[some, at[some]]
        alive &= relax * relax * between[rows, at] > far
        alive[rows, at] = False
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point (-1: none). Point 0 is where searches start."""
    n = len(points)
    graph = np.full((n + 1, 2 * DEGREE), -1, np.int32)
    for at in range(0, n, BATCH):
        owner = np.arange(at, min(n, at + BATCH))
        if at:
            options, _ = beam_search(points[:at], graph[:at], 0, points[owner], BUILD_BEAM)
        else:
            options = np.argsort(-(points[owner] @ points[owner].T), axis=1)[:, :BUILD_BEAM].astype(np.int32)
        graph[owner, :DEGREE] = prune(points, owner, options)
        # Link back; a point whose list runs full is pruned again.
        to, back = graph[owner, :DEGREE].ravel(), np.repeat(owner, DEGREE)
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        keep = (to >= 0) & (place < BATCH // 8)
        goal, row = np.unique(to[keep], return_inverse=True)
        more = np.full((len(goal), place[keep].max(initial=0) + 1), -1, np.int32)
        more[row, place[keep]] = back[keep]
        held = np.sort(np.concatenate([graph[goal], more], axis=1), axis=1)[:, ::-1]
        full = (held >= 0).sum(axis=1) > 2 * DEGREE
        graph[goal[~full]] = held[~full, :2 * DEGREE]
        for part in np.array_split(np.flatnonzero(full), -(-full.sum() // BATCH) or 1):
            graph[goal[part]] = -1
            graph[goal[part], :DEGREE] = prune(points, goal[part], held[part])
    return graph[:n]


def equally_long(rows: np.ndarray) -> np.ndarray:
    """Add a component that brings every row to the largest length."""
    size = np.einsum("ij,ij->i", rows, rows)
    return np.column_stack([rows, np.sqrt(np.maximum(size.max() - size, 0))]).astype(np.float32)


def build_index(vectors: DataFrame, ident: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per shard and vector length with its ids, vectors and graph, written to the shared folder."""
    rows = vectors.where(takes_part(F.col(vector)) & F.col(ident).isNotNull()).select(F.col(ident).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    shards = -(-rows.count() // SHARD) or 1

    def build(key: tuple, part: pa.Table) -> pa.Table:
        found = []
        for dims, (ids, rows) in by_length(part, np.float64).items():
            # Equal vectors are one point of the graph, which has all their ids in order.
            rows, point = np.unique(rows, axis=0, return_inverse=True)
            order = np.random.default_rng(SEED).permutation(len(rows))
            rows, point = rows[order], np.argsort(order)[point]
            ids, counts = ids[np.lexsort((ids, point))], np.bincount(point)
            found.append((key[0].as_py(), dims, ids.tobytes(), counts.tobytes(), rows.tobytes(), build_graph(equally_long(rows)).tobytes()))
        return pa.table(list(map(list, zip(*found))), schema=pa.schema([("shard", pa.int32()), ("dims", pa.int32()), *((n, pa.binary()) for n in ("ids", "counts", "rows", "graph"))]))

    index = (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
             .applyInArrow(build, "shard int, dims int, ids binary, counts binary, rows binary, graph binary"))
    return staged(index, "vector-index")


def takes_part(vector: Column) -> Column:
    return usable(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def search_index(index: DataFrame, queries: DataFrame, k: int = TOP, ident: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, id and score of the ``k`` nearest other vectors found for each query.

    Scores are exact inner products in double precision, ties go to the smaller
    id. Vectors that are null, zero or not finite take no part; a repeated
    row counts as one; an empty index or no queries give no rows.
    """
    asked = queries.where(takes_part(F.col(vector)) & F.col(ident).isNotNull()).select(F.col(ident).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    lots = -(-asked.count() // QUERIES) or 1
    shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    asked = asked.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(lots)).cast("int").alias("lot"))
    index = index.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        found, asked = [], by_length(asked, np.float64)
        for one in part.to_pylist():
            if one["dims"] not in asked:
                continue
            ids, counts = (np.frombuffer(one[n], np.int64) for n in ("ids", "counts"))
            rows = np.frombuffer(one["rows"], np.float64).reshape(len(counts), -1)
            graph = np.frombuffer(one["graph"], np.int32).reshape(len(counts), -1)
            query_ids, query_rows = asked[one["dims"]]
            points = equally_long(rows)
            near, _ = beam_search(points, graph, 0, np.column_stack([query_rows, np.zeros(len(query_rows))]).astype(np.float32), max(SEARCH_BEAM, 2 * k))
            score = np.matmul(rows[near], query_rows[:, :, None])[:, :, 0]
            # Of equal vectors the smallest ids can rank, and one more if the query is among them.
            each = np.arange(min(k + 1, counts.max()))
            missing = (near < 0)[:, :, None] | (each >= counts[near][:, :, None])
            near_ids = ids[np.where(missing, 0, (np.cumsum(counts) - counts)[near][:, :, None] + each)]
            missing |= near_ids == query_ids[:, None, None]
            score = np.where(missing, -np.inf, score[:, :, None]).reshape(len(near), -1)
            near_ids = near_ids.reshape(len(near), -1)
            best = np.lexsort((near_ids, -score), axis=1)[:, :k]
            take = lambda a: np.take_along_axis(a, best, axis=1).ravel()
            ok = np.isfinite(take(score))
            found.append(pa.table({"query_id": np.repeat(query_ids, best.shape[1])[ok], "id": take(near_ids)[ok], "score": take(score)[ok]}))
        return pa.concat_tables(found) if found else pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    near = index.groupBy("shard", "lot").cogroup(asked.groupBy("shard", "lot")).applyInArrow(search, "query_id long, id long, score double")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(ident), "score"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
