"""SimHash links and ranked search against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from reelstat.llm import lexical_search, queries
from reelstat.llm.lexical_search import search
from reelstat.llm.simhash import close_fingerprints, link_by_simhash
from tests.conftest import data_root

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=2):
    """Smallest place reachable for each of ``prints``, comparing every two."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= distance:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(prints))]


def test_simhash_links(spark, folder):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    prints = [fingerprint(text) for _, text in docs]
    want = {(docs[i][0], f"{prints[i]:016x}", docs[c][0]) for i, c in enumerate(components(prints))}
    got = [tuple(r) for r in queries.simhash_copies(spark, folder).collect()]
    assert len(got) == len(docs) and set(got) == want


def test_every_close_pair_of_fingerprints_is_connected(spark):
    draw = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        at = draw.getrandbits(64)
        for _ in range(20):
            prints.add(at)
            for _ in range(draw.randint(1, 3)):
                at ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    rows = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint bigint")
    root = {signed(x): signed(x) for x in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in close_fingerprints(rows).collect():
        root[top(a)] = top(b)
    want = components(prints)
    groups = Counter((want[i], top(signed(x))) for i, x in enumerate(prints))
    assert len(groups) == len(set(want)) == len({g for _, g in groups})


def test_simhash_of_odd_rows(spark):
    rows = [(None, "a b c d", 1), (5, "A  b\tc d", 2), (5, "a b c d", 2), (9, None, 3), (7, "", 4), (None, "zz yy xx", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint int")
    got = Counter((r.doc_id, r.component_id) for r in link_by_simhash(docs).collect())
    assert got == {(None, 5): 1, (5, 5): 2, (9, 7): 1, (7, 7): 1, (None, None): 1}
    assert link_by_simhash(docs.limit(0)).count() == 0


def ranked(docs, items, k=20):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        asked = [(t, r, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))) for t, r in Counter(terms(text)).items()]
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(r * w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, r, w in asked if t in c)
            scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return rows


def test_search_ranks_like_full_scoring(spark, folder):
    rows = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
    want = ranked(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"))
    assert want and sorted(tuple(r) for r in queries.benchmark_search(spark, folder).collect()) == sorted(want)


def test_search_with_ties_small_shards_and_many_passes(spark, monkeypatch):
    """Invented texts of few different words, so that many scores are equal."""
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["x", "Y", "z-w", "é", "7"], k=draw.randint(0, 6))) for _ in range(500)] + [None, ""]
    docs = [(None if i % 50 == 0 else i % 400, t) for i, t in enumerate(texts)]
    items = [("q1", "X y"), ("q2", "é É 7 7"), ("q3", None), ("q4", "nowhere"), ("q5", "w z x"), (None, "7")]
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, score int").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        got = [tuple(r) for r in search(frame, spark.createDataFrame(items, "item_id string, text string"), 20).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got, key=repr) == sorted(ranked(docs, items), key=repr)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [(1, 1, 1)]
