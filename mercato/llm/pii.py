"""Find personal data in texts: strict forms, and loose candidates judged by boosted trees.

Four strict forms (mail address, network address, card number, phone number) are
always reported. Looser generators propose overlapping spans such as
spelled-out mail addresses and grouped digits. Gradient-boosted trees
judge them by format and context. They learn from the candidates of all texts,
where one that meets a strict form is a true one; each generator's
threshold is set on candidates the trees did not see. The trees become a
Spark column expression, so judging needs no other engine and moves no data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mercato.llm.spans import find_spans, let, written
from mercato.llm.staging import staged, table

TREES = 8
DEPTH = 3
PRECISION = 0.98
CONTEXT = 24


def luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    def term(back: Column, i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return let(F.reverse(digits), lambda back: F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), lambda s, i: s + term(back, i))) % 10 == 0


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_card(match: Column) -> Column:
    return let(digits_of(match), lambda d: F.when(F.length(d).between(16, 19), luhn(d)).otherwise(False))


class Form(NamedTuple):
    name: str
    pattern: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)


_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A match starts where its run of characters starts, or where the match before it ended. Possessive
#: repeats keep the time in proportion to the text.
FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Form("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++", is_card),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits_of(m)).between(8, 15)),
)
GENERATORS = (
    Form("maybe_address", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,64}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,64}+){1,4}"),
    Form("maybe_number", r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,24}(?![0-9A-Za-z])"),
)
CUES = r"(?i)(mail|phone|tel|call|mobil|fax|card|visa|address|contact|\bip\b)"
FEATURES = ("digits", "letters", "length", "at", "plus", "dots", "spaces", "groups", "longest", "check", "bytes", "cue", "generator")


def features(match: Column, before: Column, generator: int) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    number = lambda pattern: F.length(match) - F.length(F.regexp_replace(match, pattern, ""))
    runs = F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0))
    return [c.cast("double") for c in (
        number("[0-9]"), number("[A-Za-z]"), F.length(match), number("@"), number(r"\+"), number(r"\."), number(" "), F.size(runs),
        F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)), is_card(match), match.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), before.rlike(CUES), F.lit(generator))]


def candidates(text: Column) -> Column:
    """Overlapping spans of all generators with their features."""
    def of(i: int, form: Form) -> Column:
        def judge(s: Column) -> Column:
            before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)).cast("int") + 1, F.least(s["start"], F.lit(CONTEXT)).cast("int"))
            return F.struct(F.lit(form.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.array(*features(s["value"], before, i)).alias("x"))
        return F.transform(find_spans(text, form.pattern), judge)

    return F.flatten(F.array(*[of(i, g) for i, g in enumerate(GENERATORS)]))


def strict_spans(text: Column) -> Column:
    """Spans of the strict forms, by form as listed, then start."""
    def of(form: Form) -> Column:
        return F.transform(F.filter(find_spans(text, form.pattern), lambda s: form.keep(s["value"])),
                           lambda s: F.struct(F.lit(form.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.flatten(F.array(*map(of, FORMS)))


class Judge(NamedTuple):
    """Scores a candidate's features; ``least`` has each generator's threshold."""
    score: Callable[[Column], Column]
    least: dict[str, float]


def tree_column(node, x: Column) -> Column:
    """A fitted regression tree as nested conditions over the feature array."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(x[split.featureIndex()] <= float(split.threshold()), tree_column(node.leftChild(), x)).otherwise(tree_column(node.rightChild(), x))


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``strict``, the spans of the strict forms, and ``loose``, all candidates with their features."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"strict": strict_spans(whole), "loose": candidates(whole)})


def learn(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> Judge:
    """Fit the trees and thresholds on every candidate in ``docs``."""
    return learn_from(with_candidates(docs.select(ident, text), text), ident)


def learn_from(found: DataFrame, ident: str = "doc_id") -> Judge:
    """As :func:`learn`, with candidates already found by :func:`with_candidates`.

    Candidates with the same features are one weighted example, so there are far fewer examples than candidates.
    Without true and false candidates nothing is added to the strict forms.
    """
    labelled = (found.select((F.pmod(F.xxhash64(ident), F.lit(3)) == 0).alias("test"), "strict", F.explode("loose").alias("c"))
                .select("test", "c.kind", "c.x", F.exists("strict", lambda t: (t["start"] < F.col("c.end")) & (F.col("c.start") < t["end"])).cast("int").alias("label")))
    part = staged(labelled.groupBy("kind", "label", "test", "x").agg(F.count(F.lit(1)).cast("double").alias("n")), "candidates")
    if part.where("NOT test").select("label").distinct().count() < 2:
        return Judge(lambda x: F.lit(0.0), {})
    seen = part.where("NOT test").select("label", "n", *[F.col("x")[i].alias(name) for i, name in enumerate(FEATURES)])
    model = GBTClassifier(labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen))
    trees = list(zip(model.treeWeights, model.trees))

    def score(x: Column) -> Column:
        margin = reduce(add, [F.lit(float(w)) * tree_column(t._java_obj.rootNode(), x) for w, t in trees])
        return 1 / (1 + F.exp(-2 * margin))

    counts = part.where("test").groupBy("kind", F.floor(score(F.col("x")) * 100).alias("s")).agg(F.sum(F.col("label") * F.col("n")).alias("true"), F.sum("n").alias("n")).collect()
    least: dict[str, float] = {}
    for kind in {r["kind"] for r in counts}:
        true = n = 0
        for r in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["s"]):
            true, n = true + r["true"], n + r["n"]
            if true >= PRECISION * n:
                least[kind] = r["s"] / 100
    return Judge(score, least)


def judged(found: DataFrame, judge: Judge) -> DataFrame:
    """``found`` with ``judged`` in place of ``loose``: the candidates that pass, without those that repeat a strict span."""
    def chosen(c: Column) -> Column:
        tests = [(c["kind"] == kind) & (judge.score(c["x"]) >= least) for kind, least in sorted(judge.least.items())]
        return reduce(lambda a, b: a | b, tests, F.lit(False))

    spans = F.transform(F.filter("loose", chosen), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    places = F.transform("strict", lambda s: F.concat_ws(":", s["start"], s["end"]))
    return found.withColumn("judged", let(places, lambda p: F.filter(spans, lambda c: ~F.array_contains(p, F.concat_ws(":", c["start"], c["end"]))))).drop("loose")


def with_personal_data(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``judged``: arrays of (kind, start, end).

    Positions are code points, ends exclusive. ``judged`` spans may overlap strict ones but repeat none.
    Null and empty texts have neither; rows are judged one by one, whatever their
    ids; an empty table gives no rows.
    """
    return judged(with_candidates(docs, text), judge)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: numbers by form, a digest of the strict spans and all spans."""
    proposed = staged(with_candidates(table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "personal-data")
    found = judged(proposed, learn_from(proposed))
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[number(f.name) for f in FORMS], F.sha2(written(F.col("strict")), 256).alias("base_sha256"),
                        written(F.concat("strict", "judged")).alias("spans"))
