"""Mix documents of overlapping sources to target weights.

Documents are added up by membership pattern (the set of sources a document
belongs to). A min-cost flow sends each pattern's words to the sources' quotas;
every further repetition of the same words costs more than the one before, so
nothing is repeated while unused words could fill the quota. Documents are then
chosen in a seeded random order until each pattern's share is reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import reduce
from math import ceil, sqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from mercato.llm.staging import few_rows, staged, table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
SEED = 20240229


@F.arrow_udf(T.LongType())
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([len(t.as_py().split()) if t.is_valid else 0 for t in texts], pa.int64())


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for a null text."""
    return _words(F.col(text).cast("binary"))


def source_order(source: str | None) -> tuple[bool, str]:
    """Sort key: code points, null last."""
    return source is None, source or ""


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            repeats: int = REPEATS) -> dict[str | None, float]:
    """Words wanted from each source.

    ``weights`` repeat over the sources in order and share out ``share`` times
    all words. A target stops at ``repeats`` times its source's words; what is
    above goes to the other sources by weight, until none is above.
    """
    names = sorted(sizes, key=source_order)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = [s for s in names if s in open_ and per * weight[s] > repeats * sizes[s]]
        for s in full or sorted(open_, key=source_order):
            out[s] = float(repeats * sizes[s]) if full else per * weight[s]
            left -= out[s]
            open_.discard(s)
    return out


def route(capacity: dict[tuple, int], quota: dict, repeats: int = REPEATS) -> dict[tuple, dict]:
    """Min-cost flow of words from patterns to the quotas of their sources.

    The n-th use of a pattern's words costs more than any earlier use, so the
    cheapest flow fills quotas level by level: all augmenting paths of one
    level are used before the next repetition is opened. Returns, by pattern,
    the words sent to each of its sources.
    """
    flow = {p: dict.fromkeys(p, 0) for p in capacity}
    used, need = dict.fromkeys(capacity, 0), dict(quota)
    having = {}
    for p in capacity:
        for s in p:
            having.setdefault(s, []).append(p)

    def path(start):
        """Shortest way from a pattern to a source with need, re-routing flow already sent."""
        came, queue = {("p", start): None}, deque([("p", start)])
        while queue:
            kind, x = node = queue.popleft()
            if kind == "s" and need.get(x, 0) > 0:
                steps = [node]
                while came[steps[-1]] is not None:
                    steps.append(came[steps[-1]])
                return steps[::-1]
            after = [("s", s) for s in x] if kind == "p" else [("p", p) for p in having[x] if flow[p][x] > 0]
            for n in after:
                if n not in came:
                    came[n] = node
                    queue.append(n)
        return None

    for level in range(1, repeats + 1):
        for p in capacity:
            while used[p] < level * capacity[p] and (steps := path(p)):
                back = [(steps[i + 1][1], steps[i][1]) for i in range(1, len(steps) - 1, 2)]
                amount = min([level * capacity[p] - used[p], need[steps[-1][1]], *(flow[q][s] for q, s in back)])
                for i in range(0, len(steps) - 1, 2):
                    flow[steps[i][1]][steps[i + 1][1]] += amount
                for q, s in back:
                    flow[q][s] -= amount
                need[steps[-1][1]] -= amount
                used[p] += amount
    return flow


def _fill(groups: pd.DataFrame) -> pd.DataFrame:
    """Of one pattern's open documents take the largest that still fit, until the rest of the quota is filled."""
    rest, taken = int(groups["_rest"].iloc[0]), []
    for key, mass in groups.sort_values(["_mass", "_key"], ascending=[False, True])[["_key", "_mass"]].itertuples(index=False):
        if mass <= rest:
            taken.append((groups["_pattern"].iloc[0], key, mass))
            rest -= mass
    return pd.DataFrame(taken, columns=["_pattern", "_key", "_mass"]).astype({"_key": "int64", "_mass": "int64"})


def fill_quotas(sizes: DataFrame, cuts: dict[str, int], spare: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Choose documents with ``cuts`` words in all from each pattern.

    ``sizes`` has a row per document: ``_pattern``, ``_key``, ``_mass`` (words) and ``_bucket``. Returns each pattern's ``_edge``,
    whose earlier buckets are taken whole, and the documents taken from this bucket on. What an edge bucket leaves
    open is carried on to later buckets, where only documents count that still fit. Each of these rounds fills at least half
    of what was left, so there are few; the last one ends where nothing fits any more. A pattern whose unused documents
    are all too long then uses short ones again, as often as ``spare`` allows.
    """
    spark = sizes.sparkSession
    first, parts, spare = None, [], dict(spare)
    left = {p: (-1, cut) for p, cut in cuts.items() if cut > 0}
    while left:
        state = few_rows(spark, [(p, *x) for p, x in left.items()], "_pattern string, _after long, _left long")  # a row per pattern
        open_ = sizes.join(F.broadcast(state), "_pattern").where(F.col("_bucket") > F.col("_after"))
        if first is not None:
            open_ = open_.where(F.col("_mass") <= F.col("_left"))
        edges = (open_.groupBy("_pattern", "_bucket", "_left").agg(F.sum("_mass").alias("mass"))
                 .withColumn("before", F.sum("mass").over(Window.partitionBy("_pattern").orderBy("_bucket")) - F.col("mass"))
                 .where((F.col("before") <= F.col("_left")) & (F.col("_left") < F.col("before") + F.col("mass")))
                 .select("_pattern", F.col("_bucket").alias("_edge"), (F.col("_left") - F.col("before")).alias("_rest")))
        edges = spark.createDataFrame(edges.toArrow(), edges.schema)  # a row per pattern at most
        open_ = open_.join(F.broadcast(edges), "_pattern", "left")
        if first is None:
            first, open_ = edges.drop("_rest"), open_.where(F.col("_bucket") == F.col("_edge"))
        else:  # few documents: together they hold no more words than one that did not fit, and one bucket
            open_ = open_.where(F.col("_edge").isNull() | (F.col("_bucket") <= F.col("_edge"))).withColumn("_rest", F.col("_left"))
        parts.append(staged(open_.groupBy("_pattern").applyInPandas(_fill, "_pattern string, _key long, _mass long"), "mix"))
        filled = {r["_pattern"]: r["mass"] for r in parts[-1].groupBy("_pattern").agg(F.sum("_mass").alias("mass")).collect()}
        edge = {r["_pattern"]: (r["_edge"], r["_rest"]) for r in edges.collect()}
        after = {}
        for p, (_, words) in left.items():
            rest = (edge[p][1] if len(parts) == 1 else words) - filled.get(p, 0)
            if rest > 0 and p in edge:
                after[p] = (edge[p][0], rest)
            elif rest > 0 and spare[p] > 0:
                after[p], spare[p] = (-1, rest), spare[p] - 1
        left = after
    if first is None:
        return few_rows(spark, [], "_pattern string, _edge long"), few_rows(spark, [], "_pattern string, _key long, _more long")
    return first, reduce(DataFrame.unionByName, parts).groupBy("_pattern", "_key").agg(F.count(F.lit(1)).alias("_more"))


def mix(docs: DataFrame, sources: Column, ident: str = "doc_id", text: str = "text",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
        seed: int = SEED) -> tuple[DataFrame, dict[str | None, int], dict[str | None, float]]:
    """``docs`` with ``_size`` (words) and ``_copies`` (times the mix takes the document).

    Also returns each source's words and target. ``sources`` is an array column:
    the sources a document belongs to. A null source is a source of its own;
    empty texts and documents outside every source are never taken; repeated rows are
    taken or left together; an empty table gives an empty mix. Reruns agree.

    Only one row per pattern reaches the driver. A document's place in the
    random order is a hash, so a large source never has to be sorted: whole
    buckets of hashes are taken, and only what is left is filled document by
    document. Buckets and their number both grow as the root of the pattern's documents.
    """
    pattern = F.array_sort(F.array_distinct(sources))
    rows = (docs.withColumn("_size", word_count(text)).withColumn("_pattern", F.to_json(F.struct(pattern.alias("s")), {"ignoreNullFields": "false"}))
            .withColumn("_key", F.xxhash64(F.lit(seed), F.col(ident))))
    found = rows.groupBy("_pattern").agg(F.first(pattern).alias("s"), F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size")).collect()
    members = {r["_pattern"]: tuple(r["s"] or ()) for r in found}
    sizes: dict[str | None, int] = {}
    for r in found:
        for s in members[r["_pattern"]]:
            sizes[s] = sizes.get(s, 0) + r["size"]
    wanted = targets(sizes, weights, share, repeats)
    capacity = {members[r["_pattern"]]: r["size"] for r in found}
    flow = route(capacity, {s: round(t) for s, t in wanted.items()}, repeats)
    plan = []
    for r in found:
        sent = sum(flow[members[r["_pattern"]]].values())
        whole, rest = divmod(sent, r["size"]) if r["size"] else (0, 0)
        plan.append((r["_pattern"], int(whole), int(rest), ceil(sqrt(r["n"]))))
    spark = docs.sparkSession
    plan_df = F.broadcast(few_rows(spark, plan, "_pattern string, _whole int, _cut long, _buckets int"))  # a row per pattern
    rows = rows.join(plan_df, "_pattern", "left").withColumn("_bucket", F.pmod(F.col("_key"), F.col("_buckets")))

    # Before the sum, the filter would count all words a second time, in a second Python worker of each task.
    documents = staged(rows.groupBy("_pattern", "_key", "_bucket").agg(F.sum("_size").alias("_mass")).where("_mass > 0"), "sizes")
    edges, more = fill_quotas(documents, {p: cut for p, _, cut, _ in plan}, {p: repeats - whole - 1 for p, whole, _, _ in plan})
    rows = rows.join(F.broadcast(edges), "_pattern", "left").join(more, ["_pattern", "_key"], "left")
    copies = F.col("_whole") + F.when(F.col("_bucket") < F.col("_edge"), 1).otherwise(0) + F.coalesce(F.col("_more"), F.lit(0))
    out = rows.withColumn("_copies", F.when(F.col("_size") > 0, copies).otherwise(0).cast("int"))
    return out.select(*docs.columns, "_size", "_copies"), sizes, wanted


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed, sizes, wanted = mix(docs, F.array("source"))
    stats = few_rows(spark, [(s, sizes[s], wanted[s]) for s in sizes], "source string, source_size long, target double")
    return (mixed.join(F.broadcast(stats), mixed["source"].eqNullSafe(stats["source"]), "left")  # a row per source
            .select("doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("_copies")).alias("taken")))
