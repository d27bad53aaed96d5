"""Groups of documents whose 64-bit fingerprints differ in few bits, found by joining a binary trie with itself.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word shingles, so similar texts have
similar fingerprints. Two trie nodes of equal depth stand for two sets of fingerprints, and the bits in which
their paths differ are differences of every pair below them. A pair of nodes with too many is dropped with all below it.

The 64 bits are read as runs, one more than bits may differ, starting in turn with each run. From one of these
starts any close pair has fewer differences in its first runs than there are runs, for every number of
runs (the cycle lemma). So each trie allows no difference in its first run, one up to the end of the second, and so on,
which drops almost all pairs of nodes early. The upper nodes are keys of a shuffle; the tries below them fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercato.llm.components import connected_components
from mercato.llm.staging import staged, table
from mercato.llm.words import words_of

WIDTH = 3
BITS = 3
SEED = 42
#: Fingerprints below a pair of nodes that one task joins; more are split further.
MOST = 20_000
#: Levels that a large node is split by at a time.
STEP = 4
#: Pairs of nodes a task follows at once, and shingles it counts at once.
FOLLOWED = 1_000_000
COUNTED = 1 << 16


def fingerprint(text: bytes | None, width: int = WIDTH) -> int:
    """Each bit is 1 if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = words_of(text)
    if not words:
        return 0
    joined, span = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - span + 1].tolist()
    set_bits = np.zeros(64, np.int64)
    stops = (ends[span - 1:] - 1).tolist()
    for i in range(0, len(starts), COUNTED):
        part = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + COUNTED], stops[i:i + COUNTED])]
        set_bits += np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, ident: str, text: str, width: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), width) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["ident", "node"])

    return docs.select(ident, F.col(text).cast("binary")).mapInArrow(read, f"ident {docs.schema[ident].dataType.simpleString()}, node long")


def budget(depth: int, run: int) -> int:
    """Bits that may differ in the first ``depth`` bits."""
    return -(-depth // run) - 1


def joined_label(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of each ``a`` with that of its ``b``: the smallest member names a group."""
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label


def close_groups(prints: np.ndarray, depth: int, across: bool, run: int) -> np.ndarray:
    """For each of the sorted distinct ``prints`` the first one of its group, groups being joined by close pairs.

    All share their first ``depth`` bits; or, with ``across``, they lie below two nodes and are only compared across these.
    """
    n = len(prints)
    label = np.arange(n)
    levels = [np.flatnonzero(np.append(True, (prints[1:] ^ prints[:-1]) >> np.uint64(64 - d) != 0)) if d else np.zeros(1, np.int64) for d in range(depth, 65)]
    if across and len(levels[0]) != 2:
        return label
    second = int(across)
    apart = int(prints[0] ^ prints[-1]) >> (64 - depth) if across else 0
    todo = [(depth, np.array([0]), np.array([second]), np.array([apart.bit_count()]))]
    while todo:
        d, left, right, differ = todo.pop()
        starts = levels[d - depth]
        if len(left) > FOLLOWED:
            # Nodes whose fingerprints are all known to be one group need no further links.
            low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            open_ = np.flatnonzero((low[left] != high[right]) | (low[right] != high[left]))
            todo += [(d, left[part], right[part], differ[part]) for part in np.array_split(open_, 2)]
            continue
        if d == 64:
            label = joined_label(label, starts[left], starts[right])
            continue
        below = levels[d + 1 - depth]
        first = np.searchsorted(below, starts)
        two = np.diff(np.append(first, len(below))) == 2
        one = (prints[starts] >> np.uint64(63 - d)) & np.uint64(1) == 1
        zero_child, one_child = np.where(one, -1, first), np.where(one, first, np.where(two, first + 1, -1))
        same = left == right
        turned = ~same
        a = np.concatenate([zero_child[left], one_child[left], zero_child[left], one_child[left][turned]])
        b = np.concatenate([zero_child[right], one_child[right], one_child[right], zero_child[right][turned]])
        c = np.concatenate([differ, differ, differ + 1, differ[turned] + 1])
        sizes = np.diff(np.append(below, n))
        keep = (a >= 0) & (b >= 0) & (c <= budget(d + 1, run))
        keep &= (a != b) | (sizes[a] > 1)
        if keep.any():
            todo.append((d + 1, a[keep], b[keep], c[keep]))
    return label


def top(value: Column, depth: int) -> Column:
    """The first ``depth`` bits of a number."""
    return F.shiftrightunsigned(value, 64 - depth) if depth else F.lit(0).cast("long")


def node_pairs(prints: DataFrame, n: int, bits: int, most: int) -> Iterator[tuple[int, DataFrame]]:
    """Depths, and there the fingerprints below each pair of nodes (``turn``, ``a``, ``b``) that one task can join."""
    run = 64 // (bits + 1)
    depth = min(run, max(0, (2 * n // most).bit_length()))
    turned = [F.struct(F.lit(t).alias("turn"), (F.shiftleft("node", t * run).bitwiseOR(F.shiftrightunsigned("node", 64 - t * run)) if t else F.col("node")).alias("value"))
              for t in range(bits + 1)]
    rows = prints.select(F.inline(F.array(*turned))).withColumn("a", top(F.col("value"), depth)).withColumn("b", F.col("a"))
    while True:
        rows = staged(rows, "trie-nodes")
        sizes = rows.groupBy("turn", "a", "b").agg(F.count(F.lit(1)).alias("n"))
        large = staged(sizes.where(F.col("n") > most).drop("n"), "large-nodes") if depth < 64 else None
        if large is None or large.isEmpty():
            yield depth, rows
            return
        yield depth, rows.join(large, ["turn", "a", "b"], "left_anti")
        step = min(STEP, 64 - depth)
        own, other = top(F.col("value"), depth + step), F.when(top(F.col("value"), depth) == F.col("a"), F.col("b")).otherwise(F.col("a"))
        met = (rows.join(large, ["turn", "a", "b"], "left_semi").withColumn("own", own)
               .withColumn("met", F.explode(F.transform(F.sequence(F.lit(0), F.lit((1 << step) - 1)), lambda w: F.shiftleft(other, step).bitwiseOR(w.cast("long"))))))
        depth += step
        rows = (met.where(F.bit_count(F.col("own").bitwiseXOR(F.col("met"))) <= budget(depth, run))
                .select("turn", "value", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b")))


def joined_below(depth: int, run: int):
    """Of the fingerprints below a pair of nodes at ``depth``, links (a, b) that join each close group."""
    def join(key: tuple, held: pa.Table) -> pa.Table:
        turn, a, b = (k.as_py() for k in key)
        values = np.unique(held.column("value").to_numpy().view(np.uint64))
        label = close_groups(values, depth, a != b, run)
        back = np.uint64(turn * run)
        nodes = ((values >> back) | (values << (np.uint64(64) - back)) if turn else values).view(np.int64)
        linked = label != np.arange(len(label))
        return pa.table({"a": nodes[linked], "b": nodes[label[linked]]})

    return join


def close_links(prints: DataFrame, bits: int, most: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all that differ in at most ``bits`` bits."""
    run = 64 // (bits + 1)
    return reduce(DataFrame.union, [rows.groupBy("turn", "a", "b").applyInArrow(joined_below(depth, run), "a long, b long")
                                    for depth, rows in node_pairs(prints, prints.count(), bits, most)])


def close_fingerprints(docs: DataFrame, ident: str = "doc_id", text: str = "text", width: int = WIDTH, bits: int = BITS, most: int = MOST) -> DataFrame:
    """Each row's id, its ``fingerprint`` in hexadecimal, and ``component_id``, the smallest id that links lead to.

    Fingerprints link when at most ``bits`` bits differ (1, 3 or 7); equal ones always do. A text of fewer than ``width``
    words is one shingle; null and empty texts have fingerprint zero and link like any other. Rows without an id take
    part, but name no group. Repeated rows come back as often as they occur; an empty table gives no rows.
    """
    found = staged(fingerprints(docs, ident, text, width), "fingerprints")
    firsts = staged(found.groupBy("node").agg(F.min("ident").alias("first")), "distinct-fingerprints")
    groups = staged(connected_components(close_links(firsts.select("node"), bits, most)), "groups")
    least = staged(groups.join(firsts, "node").groupBy("component").agg(F.min("first").alias("least")), "group-ids")
    named = staged(groups.join(least, "component").select("node", "least"), "named-groups")
    classes = staged(firsts.join(named, "node", "left").select("node", F.coalesce("least", "first").alias("component_id")), "classes")
    return found.join(classes, "node", "left").select(
        F.col("ident").alias(ident), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    return close_fingerprints(table(spark, folder, "documents"))
