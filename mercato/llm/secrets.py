"""Find and mask secrets in texts through a trigram index.

Every rule's pattern is turned into a Boolean query over trigrams. An index holds,
by block of documents, the documents with each trigram that any rule asks for.
Intersecting and joining these lists leaves each rule's candidates, and only
they are matched against the pattern. A rule without mandatory trigrams
reads every text. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercato.llm.spans import find_spans, let, no_spans, written
from mercato.llm.staging import table
from mercato.llm.trigrams import Query, trigram_query

BLOCK = 4096
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


class Rule(NamedTuple):
    """``keep`` drops matches that are too short; ``masked`` is replaced by ``mask`` when a text is cleaned."""
    name: str
    pattern: str
    masked: str
    mask: str = "[secret]"
    keep: Callable[[Column], Column] = lambda match: F.lit(True)


#: Assigned credentials, cloud access keys and long hexadecimal keys come first; then tokens of known form.
RULES = (
    Rule("assign", ASSIGNMENT, r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{12,}""", "$1[secret]",
         lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}", r"[0-9a-f]{16,}"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abp]-[A-Za-z0-9-]{20,}", r"xox[abp]-[A-Za-z0-9-]{20,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
)
BASE = ("assign", "access", "hex")


def _candidates(query: Query, postings: Column) -> Column:
    """Documents of a block that satisfy the query."""
    listed = lambda t: F.coalesce(postings[t], F.array().cast("array<bigint>"))
    both = lambda a, b: F.array_intersect(a, b)
    return reduce(both, [reduce(F.array_union, [reduce(both, map(listed, sorted(all_of))) for all_of in any_of]) for any_of in query])


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "_key", text: str = "text") -> DataFrame:
    """``key`` and the names of the rules whose trigrams its text holds, for documents that have any."""
    queries = {r.name: q for r in rules if (q := trigram_query(r.pattern))}
    asked = sorted({t for q in queries.values() for any_of in q for all_of in any_of for t in all_of})
    held = let(F.lower(text), lambda low: F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in asked])))
    blocks = -(-docs.count() // BLOCK) or 1
    postings = (docs.select(key, F.explode(held).alias("trigram")).groupBy(F.pmod(F.hash(key), F.lit(blocks)).alias("block"), "trigram")
                .agg(F.collect_set(key).alias("keys"))
                .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("postings")))
    named = lambda rule: lambda k: F.struct(k.alias("key"), F.lit(rule).alias("rule"))
    found = F.flatten(F.array(*[F.transform(_candidates(q, F.col("postings")), named(n)) for n, q in queries.items()]))
    return postings.select(F.explode(found).alias("f")).groupBy(F.col("f.key").alias(key)).agg(F.collect_set("f.rule").alias("_rules"))


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: arrays of (start, end, kind, rank), by start, then rule.

    Positions are code points, ends exclusive. Null and empty texts have no secrets. Rows
    with the same or no id are each judged on their own text; an empty table gives no rows.
    """
    return _matched(docs, rules, ident, text).drop("_key", "_rules")


def _matched(docs: DataFrame, rules: tuple[Rule, ...], ident: str, text: str) -> DataFrame:
    """``docs`` with ``secrets``, and ``_rules``: those whose trigrams the text holds."""
    keyed = docs.withColumn("_key", F.xxhash64(ident))  # equal keys only add candidates
    keyed = keyed.join(candidate_rules(keyed, rules, text=text), "_key", "left")

    def matches(rank: int, rule: Rule) -> Column:
        spans = F.filter(find_spans(F.col(text), rule.pattern), lambda s: rule.keep(s["value"]))
        spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(rule.name).alias("kind")))
        wanted = F.array_contains("_rules", rule.name) if trigram_query(rule.pattern) else F.col(text).isNotNull()
        return F.when(wanted, spans)

    found = F.array_sort(F.flatten(F.array_compact(F.array(*[matches(i, r) for i, r in enumerate(rules)]))))
    return keyed.withColumn("secrets", found)


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask; other texts stay as they are.

    Secrets that a shorter match before them hides are masked too, as in ``token: secret: ...``.
    """
    masked = reduce(lambda t, r: F.regexp_replace(t, r.masked, r.mask), rules, F.col(text))
    found = _matched(docs, rules, ident, text)
    suspect = (F.size("secrets") > 0) | F.col("_rules").isNotNull()
    return found.withColumn(text, F.when(suspect, masked).otherwise(F.col(text))).select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: numbers by kind, a digest of the base kinds and all spans."""
    found = with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(number, BASE), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
