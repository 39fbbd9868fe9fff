"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from reelstat.llm.word_runs import collapse_runs, run_report


def runs_of(words, repeats=4, least=6):
    """All runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(least, repeats * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def kept_words(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_texts():
    """Invented word sequences: random, periodic, and periodic inside periodic."""
    draw = random.Random(5)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 5000, ["a", "b"] * 3, ["a", "b"] * 4]
    for _ in range(400):
        texts.append([draw.choice("ab") for _ in range(draw.randint(1, 60))])
    for _ in range(300):
        words = [draw.choice("abcdefgh") for _ in range(draw.randint(0, 30))]
        for _ in range(draw.randint(1, 3)):
            part = [draw.choice("abc" if draw.random() < 0.5 else "abcdefghijklmnop") for _ in range(draw.randint(1, 90))]
            if draw.random() < 0.4:
                part += part[-1:] * draw.randint(3, 30)
            words += (part * 7)[: int(len(part) * draw.uniform(3.5, 6.5))] + [draw.choice("abcdefgh")] * draw.randint(0, 2)
        texts.append(words)
    return texts


def test_runs_equal_those_of_all_distances(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert sum(len(runs) for runs, _ in got.values()) > 1000
    for i, words in enumerate(texts):
        want = runs_of(words)
        assert got[i] == (want, kept_words(words, want)), words


def test_report_names_the_run_that_repeats_most(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, "\t".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    for r in run_report(docs).collect():
        runs = runs_of(texts[r.doc_id])
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        share = None if best[0] is None else 1000 * best[1] // best[2]
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(r)[1:] == (len(runs), *best, share, sha(listed), sha(kept_words(texts[r.doc_id], runs)))


def test_odd_rows(spark):
    rows = [(None, "x x x x x x y", 1), (7, None, 2), (7, "", 3), (8, " \n\t", 4), (9, "É É É É É É é", 5), (9, "É É É É É É é", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()]
    assert got == [(None, [(0, 6, 1)], "x y"), (7, [], ""), (7, [], ""), (8, [], ""), (9, [(0, 6, 1)], "É é"), (9, [(0, 6, 1)], "É é")]
    assert run_report(docs.limit(0)).count() == 0
