"""Very long texts: results stay whole and the time grows with the length. All texts are made up."""

from __future__ import annotations

import time

from reelstat.llm.line_dedup import drop_common_lines
from reelstat.llm.personal_data import rule_spans


def seconds(work) -> float:
    start = time.time()
    work()
    return time.time() - start


def test_many_spans_in_one_text(spark):
    def found(n):
        text = " ".join(f"u{i}@mail.example.com" for i in range(n))
        row = rule_spans(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).select("email", "proposed").first()
        assert [text[s.start : s.end] for s in row.email] == text.split(" ") and len(row.proposed) == n

    found(10)
    assert seconds(lambda: found(40_000)) < 20


def test_many_lines_in_one_text(spark):
    lines = [f"line {i}" for i in range(100_000)]
    docs = spark.createDataFrame([(0, "\n".join(lines)), *((i, "line 7\nLINE 9 ") for i in range(1, 10))], "doc_id bigint, text string")
    start = time.time()
    got = {r.doc_id: r for r in drop_common_lines(docs).collect()}
    assert time.time() - start < 60
    assert got[0].text.split("\n") == [*lines[:7], lines[8], *lines[10:]]
    assert (got[3].text, got[3].n_lines, got[3].n_dropped) == ("", 2, 2)


def test_null_ids_and_texts_stay_apart(spark):
    rows = [(5, None), (None, "5"), (None, None), (None, "")]
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), min_docs=2).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted([(5, ""), (None, "5"), (None, ""), (None, "")], key=repr)
