"""Document quality on held-out rows, and its parts against plain Python."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from reelstat.llm import quality
from reelstat.llm.common import LOWER, UPPER
from reelstat.llm.quality import score_quality
from tests.conftest import data_root


def test_quality_of_documents_it_did_not_learn_from(spark):
    folder = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    judged = score_quality(docs, labels.where(~apart)).join(labels.where(apart), "doc_id")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[0] > 0.95 and right[1] > 0.99


def test_quality_measures_match_a_plain_count():
    texts = ["", "Ab cd  AB\n", "ab", "é é ü x", "y", "  ", "no"]
    lower = str.maketrans(UPPER, LOWER)
    array = pa.array(["left out", *texts]).slice(1)
    owner, bucket, distinct = quality._words(array)
    words = [(i, w.translate(lower)) for i, t in enumerate(texts) for w in t.split()]
    assert owner.tolist() == [i for i, _ in words]
    assert distinct.tolist() == [len({w for j, w in words if j == i}) for i in range(len(texts))]
    by_word = dict(zip((w for _, w in words), bucket.tolist()))
    assert bucket.tolist() == [by_word[w] for _, w in words] and len(set(bucket.tolist())) == len(by_word)
    owner, bucket = quality._sequences(array)
    assert owner.tolist() == [i for i, t in enumerate(texts) for _ in range(len(t.encode()) - 2)]


def test_sites_move_scores_by_what_their_documents_show(spark):
    # Invented texts: one site is mostly poor, and a middling text stands on both.
    good, poor = "a calm and useful sentence about topic{0} and thing{0}", "$$ BUY{0} ** NOW{0} $$ ** $$"
    rows = [(i, (good if i % 10 < (9 if i % 2 else 2) else poor).format(i), "fair" if i % 2 else "shady", None) for i in range(600)]
    rows += [(i, "a calm $$ BUY sentence", site, None) for i, site in ((1000, "fair"), (1001, "shady"))] + [(1002, None, None, None)]
    labels = [(i, int("calm" in text)) for i, text, _, _ in rows[:400]]
    got = score_quality(spark.createDataFrame(rows, "doc_id int, text string, source string, lang string"), spark.createDataFrame(labels, "doc_id int, quality int"))
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(rows) and 0 <= got[1002].score <= 1
    for site, ids in (("fair", range(1, 600, 2)), ("shady", range(0, 600, 2))):
        assert all(got[i].kept == ("calm" in rows[i][1]) for i in ids)
    assert got[1000].evidence == got[1001].evidence
    assert got[1000].site > got[1001].site and got[1000].score > got[1001].score
    everyone = [r.evidence for r in got.values()]
    mine = [got[i].evidence for i in [*range(1, 600, 2), 1000]]
    prior = sum(everyone) / len(everyone)
    site = (sum(mine) + 50 * prior) / (len(mine) + 50)
    assert abs(got[1000].site - site) < 1e-9
    assert abs(got[1000].section - (sum(mine) + 50 * site) / (len(mine) + 50)) < 1e-9
