"""How the wording of each source differs from the other sources of its language.

Words move between machines as 64-bit digests; their text joins only the rows that need it.

1. Each task counts its terms and sends their digests with the counts. Terms in enough documents stay.
2. For the digests that stay, the smallest and the greatest text are looked up. Where these two
   differ, several terms share the digest, and those few are counted again by their text.
3. Sources are compared with each other and with their language on the digests' counts.
4. The text returns to the terms that rank high enough to be reported.

Shares are whole billionths, so all sums are exact and do not depend on the order of work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mercato.llm.folding import LETTERS, folding, terms_of
from mercato.llm.staging import staged, table

LEAST_DOCS = 10
TOP_TERMS = 10
#: Distinct terms a task holds before it sends them.
HELD = 500_000
SHARES = 1_000_000_000
_TABLE = folding(LETTERS)
#: The terms of ``text``, as ``_TABLE`` gives them.
_TERMS_SQL = (r"regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
              r"r'[^\x00-\x40\x5B-\x60\x7B-\x7F]+', 0)")
#: The hash that Spark's ``xxhash64`` gives a text.
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def in_portions(docs: DataFrame, add: Callable, rows: Callable[[tuple, object], pa.RecordBatch], schema: str) -> DataFrame:
    """``rows`` of what ``add`` gathers per language and source, sent whenever a task holds many terms."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                size += add(held, lang, source, terms_of(text.as_py(), _TABLE))
                if size >= HELD:
                    yield from (rows(key, found) for key, found in held.items())
                    held, size = {}, 0
        yield from (rows(key, found) for key, found in held.items())

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(read, schema)


def found_digests(docs: DataFrame, bits: int) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each digest, per language, source and portion of the texts."""
    def add(held: dict, lang: str, source: str, terms: list[bytes]) -> int:
        count, docs = held.setdefault((lang, source), (Counter(), Counter()))
        before = len(count)
        count.update(terms)
        docs.update(dict.fromkeys(terms).keys())  # in the order of ``count``
        return len(count) - before

    def rows(key: tuple, found: tuple[Counter, Counter]) -> pa.RecordBatch:
        count, docs = found
        digests = np.fromiter(map(_HASH, count), np.uint64, len(count)).view(np.int64) >> np.int64(64 - bits)
        numbers = [np.fromiter(c.values(), np.int64, len(count)) for c in (count, docs)]
        names = [pa.array([k], pa.string()).take(pa.array(np.zeros(len(count), np.int32))) for k in key]
        return pa.RecordBatch.from_arrays([*names, *map(pa.array, (digests, *numbers))], names=["lang", "source", "digest", "n", "docs"])

    return in_portions(docs, add, rows, "lang string, source string, digest long, n long, docs long")


def found_names(docs: DataFrame, bits: int) -> DataFrame:
    """Every term of each language, once per portion of the texts, and its digest."""
    def add(held: dict, lang: str, source: str, terms: list[bytes]) -> int:
        known = held.setdefault(lang, set())
        before = len(known)
        known.update(terms)
        return len(known) - before

    def rows(lang: str, known: set[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(known), pa.string()), pa.array(known, pa.binary()).cast(pa.string())], names=["lang", "term"])

    return in_portions(docs, add, rows, "lang string, term string").withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - bits))


def frequent(found: DataFrame, key: list[str], least: int) -> DataFrame:
    """Counts per source, and ``in_lang``, of the terms that enough documents of their language have."""
    whole = Window.partitionBy("lang", *key)
    return (found.repartition("lang", *key).groupBy("lang", "source", *key).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("in_lang", F.sum("n").over(whole)).withColumn("docs", F.sum("docs").over(whole))
            .where(F.col("docs") >= least).drop("docs"))


def term_counts(docs: DataFrame, least: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts per language, source and term, and the texts of the terms.

    A term is its digest and ``part``: empty, or the term itself where several share the digest.
    """
    counts = staged(frequent(found_digests(docs, bits), ["digest"], least), "digest-counts")
    names = staged(found_names(docs, bits).join(counts.select("lang", "digest").distinct(), ["lang", "digest"], "left_semi")
                   .groupBy("lang", "digest").agg(F.min("term").alias("name"), F.max("term").alias("last")), "term-names")
    shared = names.where("name <> last").select("lang", "digest")
    if shared.isEmpty():
        return counts.withColumn("part", F.lit("")), names
    each = F.transform(F.expr(_TERMS_SQL), lambda t: F.struct(t.alias("part"), F.shiftright(F.xxhash64(t), 64 - bits).alias("digest")))
    again = (docs.withColumn("doc", F.monotonically_increasing_id()).select("lang", "source", "doc", F.inline(each))
             .join(shared, ["lang", "digest"], "left_semi").groupBy("lang", "source", "digest", "part", "doc").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("docs", F.lit(1)))
    alone = counts.join(shared, ["lang", "digest"], "left_anti").withColumn("part", F.lit(""))
    return staged(alone.unionByName(frequent(again, ["digest", "part"], least)), "term-counts"), names


def share(n: str, total: str, kinds: str) -> Column:
    """Smoothed share of a term in billionths, at least 1; null where there are no terms."""
    return F.expr(f"1 + (CAST({SHARES} AS DECIMAL(10,0)) * CAST({n} + 2 AS DECIMAL(20,0))) div nullif(CAST({total} + 2 * {kinds} AS DECIMAL(20,0)), 0)")


def gap(p: str, q: str) -> str:
    """Squared difference of two shares over their sum."""
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def source_pairs(present: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, over all its terms.

    Most terms are missing from most sources, so the sum starts as if every term were missing from both, and
    is put right for terms of one source by their distinct shares, and for terms of both one by one.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = groups.select("lang", "source", "kinds", "absent").join(other, "lang").where("source <> item")
    none = pairs.select("lang", "source", "item", F.expr(f"IF(kinds = 0, 0L, kinds * ({gap('absent', 'other_absent')}))").alias("value"))
    shares = present.groupBy("lang", "source", "p", "absent").agg(F.count(F.lit(1)).alias("terms"))
    one = (shares.join(other, "lang").where("source <> item")
           .select("lang", "source", "item", F.expr(f"terms * ({gap('p', 'other_absent')} - {gap('absent', 'other_absent')})").alias("value")))
    mine = present.select("lang", "digest", "part", "source", "p", "absent")
    theirs = present.select("lang", "digest", "part", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("other_absent"))
    both = (mine.join(theirs, ["lang", "digest", "part"]).where("source < item").select("lang", "source", "item", F.expr(
        f"{gap('p', 'q')} - {gap('p', 'other_absent')} - {gap('absent', 'q')} + {gap('absent', 'other_absent')}").alias("value"))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    turned = [df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for df in (one, both)]
    return none.union(one).union(both).union(turned[0]).union(turned[1]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCS, top: int = TOP_TERMS, bits: int = 64) -> DataFrame:
    """Per language and source: its divergence from each other source, and the terms it uses most beyond its language.

    ``docs`` has text columns ``text``, ``lang`` and ``source``; others are ignored. Null values count as empty
    text. Terms are runs of letters A-Z and characters beyond ASCII; those in fewer than ``least`` documents
    of a language are left out. Rows of part ``pair`` name every other source of the language, rows of part ``term`` the ``top``
    terms; ties in ``value`` rank by the item's text. A source without terms still has its pairs; a repeated
    row counts as often as it occurs; an empty table gives no rows. ``bits`` is the length of a digest.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts, names = term_counts(docs, least, bits)

    langs = (counts.select("lang", "digest", "part", "in_lang").distinct()
             .groupBy("lang").agg(F.sum("in_lang").alias("lang_total"), F.count(F.lit(1)).alias("kinds")))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
                    .fillna(0, ["lang_total", "kinds", "total"]).withColumn("absent", share("0", "total", "kinds")), "source-totals")

    present = staged(counts.join(groups, ["lang", "source"])
                     .select("lang", "source", "digest", "part", "absent", share("n", "total", "kinds").alias("p"),
                             share("in_lang", "lang_total", "kinds").alias("q")), "term-shares")

    group = Window.partitionBy("lang", "source")
    pairs = source_pairs(present, groups).withColumn("part", F.lit("pair"))
    high = (present.where("p > q").withColumn("value", F.expr(gap("p", "q")))
            .withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= top)
            .join(names.select("lang", "digest", "name"), ["lang", "digest"])
            .select("lang", "source", F.expr("IF(part = '', name, part)").alias("item"), "value", F.lit("term").alias("part")))
    ranked = [df.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item"))) for df in (pairs, high)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the documents, and their telling terms."""
    return source_divergence(table(spark, folder, "documents"))
