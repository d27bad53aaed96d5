"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors over all words that examples
share. Each weight is also multiplied by how clearly the word tells toxic examples from others,
since most words of a toxic text are ordinary. One more term, which every text has, lets texts
without telling words resemble each other. Lists of the rarer words are read in full. For the few
common words, the index knows the largest weight in every block of examples, which rules out
examples that cannot be among the nearest before their own weights are read. The neighbours' votes, weighted by
similarity, are turned into a probability learned from examples that the index had not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from mercato.llm.staging import table

#: At most so many labelled texts are learned from.
EXAMPLES = 8000
NEIGHBOURS = 25
BLOCK = 8
EVIDENCE = 3

#: A word in more than one of so many examples is common.
COMMON = 4
#: Weight of a word that tells nothing, and of the term that every text has.
LEAST_TELLING = 0.1
SHARED = 3.0

_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TO_SPACE = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def words_in(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_TO_SPACE).split()


def shared_words(texts: Iterable[bytes | None]) -> list[list[bytes]]:
    """The words of each text; equal words are one object, which keeps thousands of texts small."""
    seen: dict[bytes, bytes] = {}
    return [[seen.setdefault(w, w) for w in words_in(t)] for t in texts]


class ExampleIndex:
    """Labelled TF-IDF vectors: word lists, and blocks with the largest weight of each common word."""

    def __init__(self, texts: list[list[bytes]], toxic: np.ndarray, ids: list):
        n = len(texts)
        shown = Counter(w for t in texts for w in set(t))
        self.places = {w: i for i, w in enumerate(w for w, k in shown.items() if k > 1)}  # a word of one example matches no other
        known = [self.known(t) for t in texts]
        held = np.bincount(np.concatenate([np.empty(0, int), *(t for t, _ in known)]), minlength=len(self.places))
        by_toxic = np.bincount(np.concatenate([np.empty(0, int), *(t for (t, _), y in zip(known, toxic) if y)]), minlength=len(self.places))
        self.factor = np.append((1 + np.log((n + 1) / (held + 1))) * np.maximum(telling(held, by_toxic, n, int(toxic.sum())), LEAST_TELLING), SHARED)
        vectors = [self.weigh(*k) for k in known]
        frequent = np.append(held > n / COMMON, True)
        self.common = np.where(frequent, np.cumsum(frequent) - 1, -1)
        main = [max(((w, t) for t, w in zip(*v) if frequent[t] and t < len(held)), default=(0, -1))[1] for v in vectors]
        order = sorted(range(n), key=lambda i: (main[i], vectors[i][1][-1], i))  # alike examples of like length share blocks
        self.toxic, self.ids = toxic[order].astype(float), [ids[i] for i in order]
        self.steps = np.array([0.0, 1.0]), np.array([0.0, 1.0])

        terms, weights = (np.concatenate([np.empty(0, kind), *(vectors[i][k] for i in order)]) for k, kind in ((0, int), (1, float)))
        rows = np.repeat(np.arange(n), [len(vectors[i][0]) for i in order])
        often = frequent[terms]
        self.often = np.zeros((n, int(frequent.sum())))
        self.often[rows[often], self.common[terms[often]]] = weights[often]
        self.bounds = np.maximum.reduceat(self.often, np.arange(0, n, BLOCK)) if n else self.often
        by_term = np.argsort(terms[~often], kind="stable")
        self.list_rows, self.list_weights = rows[~often][by_term], weights[~often][by_term]
        self.list_starts = np.searchsorted(terms[~often][by_term], np.arange(len(frequent) + 1))

    def known(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the text's words that the index has, and how often each occurs."""
        return np.unique(np.array([p for p in map(self.places.get, words) if p is not None], int), return_counts=True)

    def weigh(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's vector of length 1, the shared term last."""
        terms = np.append(terms, len(self.factor) - 1)
        weights = (1 + np.log(np.append(times, 1))) * self.factor[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples, best first, and their cosines; ties go to the earlier one."""
        n, common = len(self.ids), self.common[terms]
        rare = common < 0
        starts, ends = self.list_starts[terms[rare]], self.list_starts[terms[rare] + 1]
        lengths = ends - starts
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        part = np.bincount(self.list_rows[at], self.list_weights[at] * np.repeat(weights[rare], lengths), n)

        query = np.zeros(self.often.shape[1])
        query[common[~rare]] = weights[~rare]
        whole = lambda some: part[some] + self.often[some] @ query
        most = part + np.repeat(self.bounds @ query, BLOCK)[:n]
        first = np.argpartition(-most, NEIGHBOURS)[:NEIGHBOURS] if n > NEIGHBOURS else np.arange(n)
        at = np.flatnonzero(most >= whole(first).min() - 1e-9)  # more than rounding
        cos = whole(at)
        if len(at) > NEIGHBOURS:
            near = cos >= np.partition(cos, -NEIGHBOURS)[-NEIGHBOURS]
            at, cos = at[near], cos[near]
        best = np.lexsort((at, -cos))[:NEIGHBOURS]
        return at[best], cos[best]

    def vote(self, at: np.ndarray, cos: np.ndarray) -> float:
        """Share of toxic neighbours, a nearer one counting more."""
        weight = 1 / (1.01 - np.minimum(cos, 1))
        return float(weight @ self.toxic[at] / weight.sum())

    def score(self, text: bytes | None) -> tuple[float, list]:
        """Probability that the text is toxic, and its nearest examples."""
        if not self.ids:
            return 0.0, []
        at, cos = self.nearest(*self.weigh(*self.known(words_in(text))))
        evidence = [{"id": self.ids[a], "cosine": float(c), "toxic": bool(self.toxic[a])} for a, c in zip(at[:EVIDENCE], cos)]
        return float(np.interp(self.vote(at, cos), *self.steps)), evidence


def telling(held: np.ndarray, by_toxic: np.ndarray, n: int, toxic: int) -> np.ndarray:
    """By how many standard errors toxic examples hold each word more often than others do."""
    p, other = (held + 1) / (n + 2), n - toxic
    if not toxic or not other:
        return np.zeros(len(held))
    return (by_toxic / toxic - (held - by_toxic) / other) / np.sqrt(p * (1 - p) * (1 / toxic + 1 / other))


def rising_means(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: points of a rising line from votes to observed shares."""
    if not len(x):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    runs: list[list[float]] = []
    for v in np.unique(x):
        some = y[x == v]
        runs.append([v * len(some), some.sum(), len(some)])
        while len(runs) > 1 and runs[-2][1] / runs[-2][2] >= runs[-1][1] / runs[-1][2]:
            last = runs.pop()
            runs[-1] = [a + b for a, b in zip(runs[-1], last)]
    sums = np.array(runs)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit(labelled: DataFrame, ident: str = "doc_id", text: str = "text", label: str = "toxic") -> ExampleIndex:
    """Index at most ``EXAMPLES`` labelled texts. Rows without a label are left out.

    Each half of the examples votes on the other half; these votes and the true labels give the probabilities.
    Without examples every score is 0.
    """
    sample = (labelled.where(F.col(label).isNotNull()).select(F.col(ident).alias("id"), F.col(text).cast("binary").alias("text"), F.col(label).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(EXAMPLES))
    rows = sample.toArrow()
    texts, toxic, ids = shared_words(t.as_py() for t in rows["text"]), rows["toxic"].to_numpy() > 0, rows["id"].to_pylist()
    index = ExampleIndex(texts, toxic, ids)
    half, votes = np.arange(len(ids)) % 2, np.zeros(len(ids))
    for part in (0, 1) if len(ids) > 1 else ():
        seen, unseen = np.flatnonzero(half == part), np.flatnonzero(half != part)
        other = ExampleIndex([texts[i] for i in seen], toxic[seen], [ids[i] for i in seen])
        votes[unseen] = [other.vote(*other.nearest(*other.weigh(*other.known(texts[i])))) for i in unseen]
    index.steps = rising_means(votes, toxic)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1) for every row's whole text, with the nearest examples as evidence.

    A null or empty text is scored as a text without known words. Repeated rows get the
    same score each; an empty table gives no rows. Further columns of ``docs`` are left out.
    Evidence names examples by their id as text.
    """
    model = docs.sparkSession.sparkContext.broadcast(index)  # bounded by EXAMPLES
    evidence_type = pa.list_(pa.struct([("id", pa.string()), ("cosine", pa.float64()), ("toxic", pa.bool_())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(t.as_py()) for t in batch.column(1)]
            evidence = [[e | {"id": None if e["id"] is None else str(e["id"])} for e in found] for _, found in scores]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in scores], pa.float64()), pa.array(evidence, evidence_type)], names=[ident, "score", "evidence"])

    kind = docs.schema[ident].dataType.simpleString()
    return docs.select(ident, F.col(text).cast("binary")).mapInArrow(
        score, f"`{ident}` {kind}, score double, evidence array<struct<id:string,cosine:double,toxic:boolean>>")


def toxicity_of(text: Column, index: ExampleIndex) -> Column:
    """The score of each text as a column, for use in one pass and without moving any text."""
    model = SparkSession.active().sparkContext.broadcast(index)  # bounded by EXAMPLES

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(t.as_py())[0] for t in texts], pa.float64())

    return score(text.cast("binary"))


def held_out(ident: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(ident).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(spark: SparkSession, folder: str) -> ExampleIndex:
    """Learn from the labelled documents that are not held out."""
    chosen = (table(spark, folder, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    return fit(table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # at most EXAMPLES rows


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is kept for testing."""
    scored = score_toxicity(table(spark, folder, "documents"), learn(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
