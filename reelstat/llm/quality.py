"""Document quality by hierarchical empirical Bayes.

Labelled documents show how much more often each character sequence and each
word stands in good texts than in poor ones, and a logistic model turns this
into a document's evidence. Sites (``source``) and their sections (``source``
and ``lang``) get posterior shares of good documents, each shrunk towards the
level above by how few documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from reelstat.llm.common import LOWER, UPPER, draw_rows, materialise, row_key, rows_not_among, text_of

FEATURES = ["sequences", "words", "variety", "log_words"]
SEQUENCE_BITS, WORD_BITS = 14, 16  # buckets of hashed three-byte sequences and words
BUCKETS = (1 << SEQUENCE_BITS) + (1 << WORD_BITS)
BASE = 0x9E3779B97F4A7C15  # any odd number
INVERSE = pow(BASE, -1, 1 << 64)
AT_ONCE = 256  # texts
BYTE_MAP = np.arange(256, dtype=np.uint8)
BYTE_MAP[list(UPPER.encode())] = list(LOWER.encode())


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every three bytes in a row."""
    data, ends = _bytes(texts)
    data, owner = data.astype(np.uint32), np.repeat(np.arange(len(texts)), np.diff(ends))
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    inside = owner[:-2] == owner[2:]
    return owner[:-2][inside], (code * np.uint32(2654435761) >> np.uint32(32 - SEQUENCE_BITS))[inside].astype(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every word, and each text's number of distinct words.

    Words are separated by spaces and control characters. A word's hash is a
    polynomial of its bytes modulo 2^64, taken from running sums over all texts.
    """
    data, ends = _bytes(texts)
    data = BYTE_MAP[data]
    within, border = data > 32, np.zeros(len(data) + 1, bool)
    border[ends] = True
    first, last = within.copy(), within.copy()
    first[1:] &= ~within[:-1] | border[1:-1]
    last[:-1] &= ~within[1:] | border[1:-1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * np.cumprod(np.full(len(data), BASE, np.uint64)), out=sums[1:])
    code = (sums[stops] - sums[starts]) * np.cumprod(np.full(len(data), INVERSE, np.uint64))[starts] * np.uint64(BASE)
    owner = np.searchsorted(ends, starts, side="right") - 1
    seen = np.unique(owner.astype(np.uint64) << np.uint64(48) | code >> np.uint64(16)) >> np.uint64(48)
    bucket = (code >> np.uint64(64 - WORD_BITS)).astype(np.int64) + (1 << SEQUENCE_BITS)
    return owner, bucket, np.bincount(seen.astype(np.int64), minlength=len(texts))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def learn_weights(labelled: DataFrame, strength: float = 5.0) -> np.ndarray:
    """Log odds of good against poor texts for each bucket, from rows of text and label.

    Every document counts alike, whatever its length. Both shares are shrunk
    towards the bucket's share in all texts, by the weight of ``strength`` documents.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts, good = batch["text"], np.asarray(batch["label"]) == 1
            total = np.zeros((2, BUCKETS))
            for owner, bucket in (_sequences(texts), _words(texts)[:2]):
                share = 1 / np.maximum(np.bincount(owner, minlength=len(good)), 1)
                for label in (0, 1):
                    mine = good[owner] == label
                    total[label] += np.bincount(bucket[mine], weights=share[owner[mine]], minlength=BUCKETS)
            used = np.flatnonzero(total.any(0))
            yield pa.RecordBatch.from_pydict({"bucket": used, "poor": total[0, used], "good": total[1, used]})

    found = labelled.select(text_of().alias("text"), "label").mapInArrow(shares, "bucket bigint, poor double, good double")
    found = found.groupBy("bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas()  # at most BUCKETS rows
    count = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    poor, good = count.get(0.0, 0), count.get(1.0, 0)
    usual = strength * (found["poor"] + found["good"]) / max(poor + good, 1)
    odds = np.log((found["good"] + usual) / (good + strength)) - np.log((found["poor"] + usual) / (poor + strength))
    weights = np.zeros(BUCKETS)
    weights[found["bucket"]] = np.round(odds, 6)
    return weights


def measure(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """``rows`` with FEATURES in place of the text: mean weight of its sequences and
    of its words, distinct words against what texts of this length usually have, and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts, n = batch["text"], batch.num_rows
            owner, bucket, distinct = _words(texts)
            size = np.bincount(owner, minlength=n)
            features = [distinct / np.maximum(size, 1) ** 0.8, np.log1p(size)]
            for owner, bucket in ((owner, bucket), _sequences(texts)):
                sums = np.bincount(owner, weights=weights[bucket], minlength=n)
                features.insert(0, sums / np.maximum(np.bincount(owner, minlength=n), 1))
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *map(pa.array, features)], [*kept, *FEATURES])

    schema = StructType([f for f in rows.schema if f.name != "text"])
    for name in FEATURES:
        schema = schema.add(name, DoubleType())
    return rows.mapInArrow(run, schema)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, strength: float = 50.0, threshold: float = 0.5) -> DataFrame:
    """``_row``, doc_id, evidence, site, section, score and kept of every row.

    The classifier learns from at most ``sample`` labelled documents: sequences
    and words from one half, how far to trust them from the other. Site and
    section shares are means of the evidence over all documents. ``strength``
    is the number of documents at which a group weighs as much as the level
    above. Without both labels in the second half every document is kept with
    score 1. A NULL text counts as empty.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")).dropDuplicates(["doc_id"])
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    # At most ``sample`` ids are sent to the texts, which stay where they are.
    known = materialise(draw_rows(known, "doc_id", sample).withColumn("half", half), "quality-labels")
    first = docs.select("doc_id", "text").join(F.broadcast(known.where("half = 0")), "doc_id").select("text", "label")
    weights = learn_weights(materialise(first, "quality-sample"))
    rows = measure(docs.select(row_key().alias("_row"), "doc_id", "source", "lang", text_of().alias("text")), weights)
    rows = materialise(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows), "quality-features")
    drawn = rows.join(F.broadcast(known.where("half = 1")), "doc_id").select("features", "label")
    if drawn.select("label").distinct().count() < 2:
        one = F.lit(1.0)
        return rows.select("_row", "doc_id", one.alias("evidence"), one.alias("site"), one.alias("section"), one.alias("score"), F.lit(True).alias("kept"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(drawn)
    evidence = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    judged = materialise(model.transform(rows).select("_row", "doc_id", "source", "lang", evidence.alias("evidence")), "quality-evidence")
    groups = judged.groupBy("source", "lang").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("n"))
    groups = materialise(groups, "quality-sections")
    good, n = groups.agg(F.sum("good"), F.sum("n")).first()
    prior = (good or 0.5) / (n or 1)
    sites = groups.groupBy("source").agg(((F.sum("good") + strength * prior) / (F.sum("n") + strength)).alias("site"))
    sites = sites.withColumnRenamed("source", "_site")
    sections = groups.join(sites, F.col("source").eqNullSafe(F.col("_site"))).select(
        F.col("source").alias("_source"), F.col("lang").alias("_lang"), "site",
        ((F.col("good") + strength * F.col("site")) / (F.col("n") + strength)).alias("section"),
    )
    sections = materialise(sections, "quality-posteriors")
    placed = judged.join(sections, F.col("source").eqNullSafe(F.col("_source")) & F.col("lang").eqNullSafe(F.col("_lang")))
    # The section moves the document's log odds by how far it departs from the corpus.
    odds = _logit(F.col("evidence")) + _logit(F.col("section")) - _logit(F.lit(prior))
    score = 1 / (1 + F.exp(-odds))
    return placed.select("_row", "doc_id", "evidence", "site", "section", score.alias("score"), (score >= threshold).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, columns unchanged."""
    bad = materialise(score_quality(docs, labels).where("not kept").select("_row"), "rejected")
    return rows_not_among(docs, row_key(), bad)
