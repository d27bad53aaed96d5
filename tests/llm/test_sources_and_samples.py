"""Source divergence, resampling towards a target, and close fingerprints, against plain versions of each."""

import hashlib
import math
import re
import zlib
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mercato.llm import divergence, fingerprints, radix, resampling
from tests.compare import diff, rows_of_duck, rows_of_spark

DOCS = "doc_id long, text string, lang string, source string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def reference_sql():
    from importlib.resources import files

    return files("mercato.llm").joinpath("source_divergence.sql").read_text()


@pytest.mark.parametrize("folder,bits", [("sf0.001", 64), ("odd", 64), ("odd", 5)])
def test_source_divergence_matches_sql(spark, data_root, reference_sql, folder, bits):
    """With digests of 5 bits almost all terms share one."""
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    got = divergence.source_divergence(docs, bits=bits)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{folder}/documents.parquet')")
    assert not diff(rows_of_spark(got, got.columns), rows_of_duck(con, reference_sql, got.columns))


def test_sources_without_terms_and_extra_columns(spark):
    rows = [(i, "Común word", "es", "a") for i in range(10)] + [(10, None, "es", None), (11, "1 2 3", "xx", "b"), (12, "", "xx", "c")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit(1)).withColumn("n", F.lit("x"))
    got = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in divergence.source_divergence(docs).collect()}
    # Both terms have the same share everywhere, so nothing differs and no term stands out.
    assert got == {("es", "a", "pair", ""): (0, 1), ("es", "", "pair", "a"): (0, 1), ("xx", "b", "pair", "c"): (0, 1), ("xx", "c", "pair", "b"): (0, 1)}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_radix_ranks_match_a_plain_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(-3000, 3000, 3000), rng.integers(-5, 5, 3000) * 10**12)]
    got = radix.ranked(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], block=100).orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows)
    assert [r["rank"] for r in got] == list(range(1, 3001))
    same = radix.ranked(spark.createDataFrame([(7, 7)] * 250, "a long, b long"), ["a", "b"], block=100)
    assert sorted(r["rank"] for r in same.collect()) == list(range(1, 251))


def plain_resample(docs, target):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    bucket = lambda w: zlib.crc32(w.encode()) % 10000
    source, wanted = np.zeros(10000), np.zeros(10000)
    for counts, texts in ((source, [t for _, t in docs]), (wanted, target)):
        for t in texts:
            for w in words(t):
                counts[bucket(w)] += 1
    s_all, t_all = source.sum(), wanted.sum()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    out = []
    for i, text in docs:
        ws = words(text)
        weight = sum(gain(bucket(w)) for w in ws)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(ws), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(fit[:10 * len(fit) // 100], 1):
        row[4] = place
    return sorted(map(tuple, out))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resampling_matches_plain_version(spark, data_root, folder):
    read = lambda name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")
    docs = read("documents").withColumn("score", F.lit("clash")).withColumn("position", F.lit(1))
    got = resampling.resample(docs, read("benchmark"))
    want = plain_resample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in read("benchmark").collect()])
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:4]) == want


def test_resampling_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "word " * 30), (1, None), (2, ""), (3, "word " * 30), (3, "word " * 30)] + [(9, "word " * 20)] * 7, "doc_id long, text string")
    target = spark.createDataFrame([("word",), (None,)], "text string")
    got = resampling.resample(docs, target).collect()
    assert len(got) == 12 and sorted(r["rank"] for r in got if r["rank"]) == [1]
    assert {(r.n_features, r.weight) for r in got if r.doc_id in (1, 2)} == {(0, 0)}
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 12


def test_word_runs_are_features():
    n, found = resampling.feature_buckets("Äpfel sind-gut 7".encode(), 2, resampling.Buckets())
    assert n == 4
    assert found.tolist() == [zlib.crc32(f.encode()) % 10000 for f in ("Äpfel", "sind", "gut", "7", "Äpfel sind", "sind gut", "gut 7")]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id of each group of (id, fingerprint), by comparing all pairs."""
    group = {i: i for i, _ in prints}
    root = lambda i: i if group[i] == i else root(group[i])
    for (i, a), (j, b) in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            group[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i in group}


def test_fingerprints_match_plain_version(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", F.lit(0).alias("node"), F.lit(0).alias("ident"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.close_fingerprints(docs).collect()}
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints}


@pytest.mark.parametrize("most,followed", [(20_000, 1_000_000), (30, 1_000_000), (20_000, 50)])
def test_trie_join_finds_all_close_fingerprints(spark, monkeypatch, most, followed):
    """Random fingerprints and dense clusters, in one task, split over many nodes, and followed in small portions."""
    monkeypatch.setattr(fingerprints, "FOLLOWED", followed)
    rng = np.random.default_rng(11)
    values = rng.integers(0, 1 << 64, 120, np.uint64).tolist()
    for centre in values[:12]:
        for _ in range(20):
            near = centre
            for bit in rng.integers(0, 64, rng.integers(1, 7)).tolist():
                near ^= 1 << bit
            values.append(near)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprints.close_links(spark.createDataFrame([(v,) for v in signed], "node long"), 3, most).collect()
    place = {v: i for i, v in enumerate(signed)}
    group = list(range(len(values)))
    for r in links:
        a, b = group[place[r.a]], group[place[r.b]]
        group = [min(a, b) if g in (a, b) else g for g in group]
    want = plain_groups(list(enumerate(values)))
    assert group == [want[i] for i in range(len(values))]


def test_groups_inside_one_task_are_followed_in_portions(monkeypatch):
    monkeypatch.setattr(fingerprints, "FOLLOWED", 20)
    rng = np.random.default_rng(3)
    prints = np.unique(np.uint64(0xABCDEF0123456789) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)))
    whole = fingerprints.close_groups(prints, 0, False, 16)
    monkeypatch.setattr(fingerprints, "FOLLOWED", 1_000_000)
    assert whole.tolist() == fingerprints.close_groups(prints, 0, False, 16).tolist()


def test_fingerprints_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, None), (4, ""), (None, "one two three"), (7, "ONE two three"), (7, "ONE two three"), (9, "one two")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in fingerprints.close_fingerprints(docs).collect()]
    assert sorted(got, key=str) == sorted([(5, 4), (4, 4), (None, 7), (7, 7), (7, 7), (9, 9)], key=str)
    assert fingerprints.close_fingerprints(docs.limit(0)).count() == 0
