"""Score texts with a language model of word triples learned from the same corpus.

1. Texts are dealt to lots of about ``LOT`` words. A lot sends each of its distinct words, pairs
   and triples once, with the number of times its training texts hold it.
2. Every shard gets a range of them, adds up the counts of all lots and builds a trie of what occurs in
   training texts. The lots' words, pairs and triples are then looked up in it; what the trie lacks was never seen.
3. The answers return to the lots, where every text's probability is put together.

A triple's probability is its count, topped up by ``TRUST`` words drawn by the pair's probability, as a
share of its first two words' count topped up alike; an unseen triple so backs off to the pair. Pairs back off to
single words in the same way. An end mark stands before and after each text.

Every word, pair and triple of the training texts is part of the model. Ranges are cut where the corpus needs it,
so the successors of a very frequent word spread over many shards; no task gets the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from mercato.llm.mixing import word_count
from mercato.llm.staging import table
from mercato.llm.trie import STEP, PairTrie
from mercato.llm.words import mix, word_hashes, words_of

#: Words that back a pair's and a triple's own count.
TRUST = {2: 300.0, 3: 10.0}
EXTRA = 0.1
LOT = 1_000_000
SHARD = 2_000_000
#: Words a shard that are read to cut the ranges, of whose keys every sixteenth counts.
SAMPLED = 100_000
WORD_BITS = 28
END_HASH = np.uint64(0x0123456789ABCDEF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, all lowest bytes first and all highest last, compressed."""
    return pa.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, np.int64)
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def marked_words(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, an end mark after each text, and how many each text has."""
    parts = [np.append(word_hashes(words_of(t.as_py())), END_HASH) for t in texts]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def keys_of(words: np.ndarray, order: int) -> np.ndarray:
    """A number for every word together with the ``order`` - 1 words before it: hash of those in the upper bits, of the word in the lower."""
    if order == 1:
        return (words >> np.uint64(1)).astype(np.int64)
    context = before = np.append(END_HASH, words[:-1])
    if order == 3:
        second = np.append([END_HASH, END_HASH], words[:-2])[:len(words)]
        context = mix(np.where(before == END_HASH, END_HASH, second) * _ODD + before)
    bits = np.uint64(WORD_BITS)
    return (mix(context) >> np.uint64(64) - bits << bits | mix(words) >> np.uint64(64) - bits).astype(np.int64)


def range_cuts(docs: DataFrame, total: int, orders: range) -> dict[int, np.ndarray]:
    """Where the key ranges of the shards meet, for each order; estimated from some texts, as it only balances the load."""
    shards = total // SHARD + 1
    if shards == 1:
        return {order: np.empty(0, np.int64) for order in orders}

    def some_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words, _ = marked_words(batch.column(0))
                for order in orders:
                    keys = np.unique(keys_of(words, order))[::16]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), order, np.int32)), pa.array(keys)], names=["order", "key"])

    fractions = [i / shards for i in range(1, shards)]
    found = (docs.sample(min(1.0, SAMPLED * shards / total), seed=1).select("text").mapInArrow(some_keys, "order int, key long")
             .groupBy("order").agg(F.percentile_approx("key", fractions, max(10_000, 20 * shards)).alias("cuts")).collect())  # a number per shard
    cuts = {r["order"]: np.unique(r["cuts"]) for r in found}
    return {order: cuts.get(order, np.empty(0, np.int64)) for order in orders}


def send_counts(lots: DataFrame, cuts: dict[int, np.ndarray]) -> DataFrame:
    """Per lot, order and shard the distinct keys, as rising steps, and their counts in training texts."""
    def send(rows: pa.Table) -> pa.Table:
        lot, out = rows.column("lot")[0].as_py(), []
        words, lengths = marked_words(rows.column("text"))
        learned = np.repeat(rows.column("trained").to_numpy(), lengths)
        for order, at in cuts.items():
            keys, back = np.unique(keys_of(words, order), return_inverse=True)
            counts = np.bincount(back, learned, len(keys))
            edges = [0, *np.searchsorted(keys, at), len(keys)]
            out += [(order, shard, lot, b - a, pack(np.diff(keys[a:b], prepend=0)), pack(counts[a:b]))
                    for shard, (a, b) in enumerate(zip(edges, edges[1:])) if a < b or order == 1]  # every lot learns how many words there are
        return pa.table(dict(zip(("order", "shard", "lot", "n", "keys", "counts"), map(list, zip(*out)))), schema=schema)

    schema = pa.schema({"order": pa.int32(), "shard": pa.int32(), "lot": pa.int64(), "n": pa.int64(), "keys": pa.binary(), "counts": pa.binary()})
    return lots.groupBy("lot").applyInArrow(send, "order int, shard int, lot long, n long, keys binary, counts binary")


def trie_of(keys: np.ndarray, counts: np.ndarray, trained: int) -> PairTrie:
    """Trie of the rising ``keys`` seen in training, each with its share of all ``trained`` words."""
    seen = counts > 0
    return PairTrie(keys[seen], np.log10(counts[seen] / trained), WORD_BITS)


def look_up(sent: DataFrame, trained: int) -> DataFrame:
    """Answers to every lot: exact counts of single words, the trie's levels of pairs and triples (0: not in it)."""
    def answer(rows: pa.Table) -> pa.Table:
        sizes = rows.column("n").to_pylist()
        keys = np.concatenate([np.cumsum(unpack(k, n)) for k, n in zip(rows.column("keys").to_pylist(), sizes)])
        keys, back = np.unique(keys, return_inverse=True)
        values = np.bincount(back, np.concatenate([unpack(c, n) for c, n in zip(rows.column("counts").to_pylist(), sizes)]), len(keys))
        distinct = int((values > 0).sum())
        if rows.column("order")[0].as_py() > 1:
            found = trie_of(keys, values, trained).find(keys)
            values = np.where(np.isnan(found), 0, 1 - np.round(found / STEP))
        ends = np.cumsum(sizes)
        return rows.select(["order", "shard", "lot", "n"]).append_column("distinct", pa.array([distinct] * len(sizes), pa.int64())).append_column(
            "values", pa.array([pack(values[back[e - n:e]]) for e, n in zip(ends, sizes)], pa.binary()))

    return sent.groupBy("order", "shard").applyInArrow(answer, "order int, shard int, lot long, n long, distinct long, values binary")


def score_texts(docs: DataFrame, held_out: Column, ident: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Each row's id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Scores are log10 probabilities of the words and one end mark; the base score counts single words only.
    The model learns from rows that are not held out; ``order`` is 2 for word pairs, 3 for triples.
    Null and empty texts are just the end mark; repeated rows are scored alike; an empty table gives no rows.
    Rows are dealt to lots by their place in ``docs``, which has to read alike each time, as files do.
    """
    docs = docs.select(F.col(ident).alias("id"), F.when(held_out, 0).otherwise(1).alias("trained"), F.col(text).cast("binary").alias("text"))
    total, trained = docs.agg(F.sum(word_count() + 1), F.sum(F.when(F.col("trained") == 1, word_count() + 1))).first()
    total, trained, orders = total or 0, trained or 0, range(1, order + 1)
    n_lots = total // LOT + 1
    lots = docs.withColumn("lot", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_lots))).repartition(n_lots, "lot")
    cuts = range_cuts(docs, total, orders)
    shards = sum(len(c) + 1 for c in cuts.values())
    answers = look_up(send_counts(lots, cuts).repartition(shards, "order", "shard"), max(1, trained))

    def put_together(rows: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = marked_words(rows.column("text"))
        starts = np.cumsum(lengths) - lengths
        answers = answers.sort_by([("order", "ascending"), ("shard", "ascending")]).to_pylist()
        values = {o: np.concatenate([unpack(a["values"], a["n"]) for a in answers if a["order"] == o])[np.unique(keys_of(words, o), return_inverse=True)[1]]
                  for o in orders}
        whole = trained + EXTRA * (sum(a["distinct"] for a in answers if a["order"] == 1) + 1)
        count = values[1]
        logs = np.log10(count + EXTRA)
        chance, texts = (count + EXTRA) / whole, count[-1]  # the last word is an end mark
        context = np.append(texts, count[:-1])
        after_end = np.append(True, words[:-1] == END_HASH)
        for o in orders[1:]:
            seen = np.where(values[o] > 0, trained * 10 ** (STEP * (1.0 - values[o])), 0)
            chance = (seen + TRUST[o] * chance) / (context + TRUST[o])
            context = np.where(after_end, texts, np.append(texts, seen[:-1]))
        add_up = lambda x: np.add.reduceat(x, starts)
        return pa.table({"id": rows.column("id"), "held_out": pa.array(rows.column("trained").to_numpy() == 0), "n_tokens": lengths,
                         "n_known": add_up((count > 0).astype(np.int64)), "train_tokens": np.full(len(lengths), trained),
                         "base_score": add_up(logs) - lengths * np.log10(whole), "score": add_up(np.log10(chance))})

    schema = T.StructType([docs.schema["id"], T.StructField("held_out", T.BooleanType()), *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")),
                           *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])
    return lots.groupBy("lot").cogroup(answers.groupBy("lot")).applyInArrow(put_together, schema).withColumnRenamed("id", ident)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is kept out of the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(table(spark, folder, "documents"), held_out)
