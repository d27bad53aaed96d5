"""Exact join of documents whose sets of word shingles are similar.

Two sets that overlap enough must share a shingle within a prefix of each, in
any order common to all sets; with a prefix longer by some shingles, they must share as
many more. Here rare shingles come first. A shingle that only one set has
matches nothing, so most documents drop out before any comparison.

1. Every set is dealt out by shingle, which gives each shingle's frequency.
2. Shared shingles return to their set, rarest first. Sets with a prefix of unshared shingles are done.
3. Sets that share a prefix shingle form a group. Small groups are compared together in one
   task, large ones in pairs of blocks, each block pair in its own task.
4. Within a task each set picks the length of its prefix by the estimated
   number of candidates, and counts shared prefix shingles before the overlap is checked exactly.
5. Links become components; equal sets count as one throughout, and meet again at the end.

Sets are told apart by 64-bit hashes, shingles by 48 bits and the bucket they are dealt to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercato.llm.components import connected_components
from mercato.llm.packed import PACKED_SQL, SIX, bucket_of, low_bytes, pack, unpack, widen
from mercato.llm.staging import staged, table
from mercato.llm.words import shingle_set

WIDTH = 5
PERCENT = 75
DEALT = 2_000_000
BLOCK = 512
EXTRA = 8
CHECK_COST = 20


def set_key(shingles: np.ndarray) -> int | None:
    """One number per distinct set; none for an empty set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())))) if len(shingles) else None


def shingle_sets(docs: DataFrame, ident: str, text: str, width: int = WIDTH) -> DataFrame:
    """Each row's ``n_shingles`` and the key of its set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64())], names=[ident, "n_shingles", "node"])

    return docs.select(ident, F.col(text).cast("binary")).mapInArrow(read, f"`{ident}` {docs.schema[ident].dataType.simpleString()}, n_shingles long, node long")


def deal(docs: DataFrame, text: str, buckets: int, width: int) -> DataFrame:
    """Send every set's shingles to their buckets, many sets in a row."""
    def flush(sets: list[np.ndarray]) -> pa.RecordBatch:
        nodes, first = np.unique(np.array([set_key(s) for s in sets]), return_index=True)
        sets = [sets[i] for i in first]
        sizes = np.array([len(s) for s in sets])
        h, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        bucket = bucket_of(h, buckets)
        order = np.argsort(bucket, kind="stable")
        return pack(bucket[order], owner[order], nodes, sizes, low_bytes(h[order]))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for t in batch.column(0):
                if len(s := shingle_set(t.as_py(), width)):
                    sets.append(s)
                    held += len(s)
                if held >= DEALT:
                    yield flush(sets)
                    sets, held = [], 0
        if sets:
            yield flush(sets)

    return docs.select(F.col(text).cast("binary")).mapInArrow(send, PACKED_SQL)


def keep_shared(places: int):
    """Of one bucket keep the shingles of two or more sets, with a level that rises with their number."""
    def shared(key: tuple, rows: pa.Table) -> pa.Table:
        nodes, sizes, owner, low, _ = unpack(rows, SIX)
        shingle = widen(low)
        order = np.lexsort((owner, shingle))
        owner, shingle = owner[order], shingle[order]
        new = np.flatnonzero((np.diff(shingle, prepend=shingle[:1] + np.uint64(1)) != 0) | (np.diff(owner, prepend=-1) != 0))
        owner, shingle = owner[new], shingle[new]
        starts = np.flatnonzero(np.diff(shingle, prepend=shingle[:1] + np.uint64(1)))
        number = np.diff(starts, append=len(shingle))
        df = np.repeat(number, number)
        keep = df > 1
        owner, shingle, df = owner[keep], shingle[keep] + (np.uint64(key[0].as_py()) << np.uint64(48)), df[keep]
        place = (nodes % places)[owner].astype(np.int32)
        order = np.lexsort((owner, place))
        level = np.minimum(255, 8 * np.log2(df)).astype(np.uint8)
        return pa.Table.from_batches([pack(place[order], owner[order], nodes, sizes, shingle[order], level[order])])

    return shared


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of which a similar set must have one, in the common order."""
    return sizes - -(-percent * sizes // 100) + 1


SETS_SQL = "node long, size int, prefix array<long>, shingles binary"


def keep_joinable(percent: int):
    """Sets that could have a similar one, with their shared shingles, rarest first."""
    def joinable(rows: pa.Table) -> pa.Table:
        nodes, sizes, owner, shingle, level = unpack(rows, np.dtype(np.int64))
        order = np.lexsort((shingle, level, owner))
        shingle, level = shingle[order], level[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(nodes)))
        out = []
        for i, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
            own = int(prefix_length(sizes[i], percent)) - (int(sizes[i]) - (b - a))
            if own > 0:
                out.append((int(nodes[i]), int(sizes[i]), shingle[a:a + own].tolist(), shingle[a:b].tobytes()))
        kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, kinds)], names=["node", "size", "prefix", "shingles"])

    return joinable


def similar_pairs(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets. ``sets`` hold shared shingles in the common order.

    A pair is only checked while nothing found so far connects it.
    """
    n, lengths = len(sets), np.array([len(s) for s in sets])
    _, shingle, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    base = prefix_length(sizes, percent) - (sizes - lengths)
    # Each further shingle costs its postings and lowers the candidates by asking for one more match.
    reads = np.concatenate([[0], np.cumsum(used[shingle])])
    extra = np.arange(EXTRA)
    ends = starts[:-1, None] + np.clip(base[:, None] + extra, 0, lengths[:, None])
    cost = (reads[ends] - reads[starts[:-1], None]) * (1 + CHECK_COST / (1 + extra))
    # No more matches than the overlap a similar set must have, or short sets would miss theirs.
    cost[extra > (sizes - prefix_length(sizes, percent))[:, None]] = np.inf
    more = np.argmin(cost, axis=1)
    ends = ends[np.arange(n), more]
    inside = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
    who = np.repeat(np.arange(n), ends - starts[:-1])
    order = np.argsort(shingle[inside], kind="stable")
    posts, post_at = who[order], np.searchsorted(shingle[inside][order], np.arange(len(used) + 1))
    group, mark, found = np.arange(n), np.zeros(len(used), bool), []
    for i in range(n):
        own = shingle[starts[i]:ends[i]]
        own = own[post_at[own + 1] - post_at[own] > 1]
        if not len(own):
            continue
        met = np.bincount(np.concatenate([posts[post_at[s]:post_at[s + 1]] for s in own]), minlength=n)
        fits = (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])) & (group != group[i])
        near = i + 1 + np.flatnonzero((met > np.minimum(more, more[i]))[i + 1:] & fits[i + 1:])
        if not len(near):
            continue
        mark[shingle[starts[i]:starts[i + 1]]] = True
        common = np.add.reduceat(mark[np.concatenate([shingle[starts[j]:starts[j + 1]] for j in near])].astype(np.int64), np.concatenate([[0], np.cumsum(lengths[near])[:-1]]))
        mark[shingle[starts[i]:starts[i + 1]]] = False
        for j in near[100 * common >= percent * (sizes[i] + sizes[near] - common)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((i, j))
    return found


def similar_sets(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) between keys of similar sets that connect each component."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = total // (6 * DEALT) + 1
    sets = staged(deal(docs, text, buckets, width).groupBy("place").applyInArrow(keep_shared(buckets), PACKED_SQL)
                  .groupBy("place").applyInArrow(keep_joinable(percent), SETS_SQL), "shingle-sets")

    posts = sets.select("node", F.explode("prefix").alias("shingle"))
    first = posts.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").drop("z")
    groups = connected_components(posts.join(first, "shingle").where("a <> node").select("a", F.col("node").alias("b")).distinct())
    groups = staged(groups, "groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    shared_tasks = -(-groups.count() // BLOCK) or 1
    small = F.col("blocks") == 1
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (groups.join(sizes, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", F.when(small, F.pmod(F.xxhash64("component"), F.lit(shared_tasks))).otherwise(F.col("component")).alias("task"),
                     F.when(small, -1).otherwise(F.least("block", "other")).alias("one"), F.greatest("block", "other").alias("two")))

    def compare(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_numpy()
        held = [np.frombuffer(s, np.int64) for s in rows.column("shingles").to_pylist()]
        found = similar_pairs(rows.column("size").to_numpy().astype(np.int64), held, percent)
        return pa.table({"a": nodes[[i for i, _ in found]] if found else pa.array([], pa.int64()), "b": nodes[[j for _, j in found]] if found else pa.array([], pa.int64())})

    return tasks.join(sets.select("node", "size", "shingles"), "node").groupBy("task", "one", "two").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, ident: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Texts link when their sets of ``width``-word shingles share at least ``percent`` percent
    of all they hold. A shorter text is one shingle; null and empty texts have none and
    stand alone. Repeated rows come back as often as they occur; an empty table gives no rows.
    """
    sets = staged(shingle_sets(docs, ident, text, width), "documents-by-set")
    groups = connected_components(similar_sets(docs, text, width, percent))
    classes = (sets.where("node IS NOT NULL").groupBy("node").agg(F.min(ident).alias("_first"))
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = classes.groupBy("component").agg(F.min("_first").alias("component_id"))
    classes = classes.join(least, "component").select("node", "component_id")
    return sets.join(classes, "node", "left").select(ident, "n_shingles", F.coalesce("component_id", F.col(ident)).alias("component_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies of each other, or nearly so."""
    return near_copies(table(spark, folder, "documents"))
