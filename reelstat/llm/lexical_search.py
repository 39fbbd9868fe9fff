"""Ranked lexical search of a set of queries against all documents (NRA).

Documents are searched in shards, one Arrow batch each. A shard keeps, for every
query term, its documents in order of impact, and reads all lists of a query from
the top, sequentially. What was read is a lower limit of a document's score; what
the unread ends of its other lists could still add gives the upper limit. Documents
whose upper limit is under the k-th best lower limit drop out. Reading goes on until
no unread document can enter and the limits of all that are left have met, so that
scores and ties are exact. Each task carries the best of its shards along, and Spark
ranks what the tasks return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.word_batches import word_codes

QUERIES_AT_ONCE = 4096  # queries that one pass over the documents answers
BETWEEN_TERMS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[ord("A") : ord("Z") + 1] += 32
TERM_BYTES[BETWEEN_TERMS] = ord(" ")


def _postings(texts: pa.Array, wanted: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text; and for each wanted term in a text, by
    term: its number, the text's place and how often it occurs there."""
    codes, starts, distinct = word_codes(texts, TERM_BYTES)
    sizes = np.diff(starts)
    number = np.array([wanted.get(w, -1) for w in distinct.to_pylist()], np.int64)[codes]
    row = np.repeat(np.arange(len(sizes)), sizes)[number >= 0]
    key, times = np.unique(number[number >= 0] * len(sizes) + row, return_counts=True)
    return sizes, key // max(len(sizes), 1), key % max(len(sizes), 1), times


def _corpus_counts(docs: DataFrame, wanted: dict[str, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and documents that hold each wanted term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(wanted) + 2, np.int64)
        for batch in batches:
            sizes, term, _, _ = _postings(batch.column(0), wanted)
            seen[:-2] += np.bincount(term, minlength=len(wanted))
            seen[-2:] += [np.count_nonzero(sizes), sizes.sum()]
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["term", "n"])

    total = np.zeros(len(wanted) + 2, np.int64)
    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most one row for each wanted term
        total[row.term] = row.n
    return int(total[-2]), int(total[-1]), total[:-2]


def _resolve(lists: list[tuple[int, np.ndarray, np.ndarray]], size: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a shard of ``size`` that can be among the ``k`` best, and their exact scores.

    ``lists`` holds (repeats, rows, impacts) of each term, the highest impact
    first. Rows that score under ``floor`` don't matter.
    """
    low, met = np.zeros(size, np.int64), np.zeros(size, bool)
    depth = [0] * len(lists)
    level = max((int(impacts[0]) for _, _, impacts in lists), default=0)
    while True:
        level //= 2
        for i, (repeats, rows, impacts) in enumerate(lists):
            end = int(np.searchsorted(-impacts, -level, "right"))
            low[rows[depth[i] : end]] += repeats * impacts[depth[i] : end]
            met[rows[depth[i] : end]] = True
            depth[i] = end
        # What the next entry of a list allows, any row not yet read in it may still gain.
        ahead = [repeats * int(impacts[end]) if end < len(impacts) else 0 for (repeats, _, impacts), end in zip(lists, depth)]
        high = low + sum(ahead)
        for (_, rows, _), end, gain in zip(lists, depth, ahead):
            if gain:
                high[rows[:end]] -= gain
        if size >= k:
            floor = max(floor, int(np.partition(low, size - k)[size - k]))
        left = np.flatnonzero(met & (high >= floor))
        if sum(ahead) == 0 or (sum(ahead) < floor and np.array_equal(low[left], high[left])):
            return left, low[left]


def _search_block(docs: DataFrame, queries: pa.Table, item_type: str, k: int) -> DataFrame:
    """query (place in ``queries``), item_id, doc_id and score: the best of every task."""
    codes, starts, distinct = word_codes(queries["text"].combine_chunks(), TERM_BYTES)
    wanted = {term: i for i, term in enumerate(distinct.to_pylist())}
    asked = [np.unique(codes[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
    items = queries["item_id"].combine_chunks()
    n_docs, n_terms, held = _corpus_counts(docs, wanted)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in asked]
        kind = None
        for batch in batches:
            ids, kind = batch.column(0), batch.column(0).type
            sizes, term, row, times = _postings(batch.column(1), wanted)
            length = 75 + 25 * sizes * n_docs // max(n_terms, 1)
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[row]))
            order = np.lexsort((-impact, term))
            row, impact = row[order], impact[order]
            ends = np.searchsorted(term, np.arange(len(wanted) + 1))
            for q, (terms, repeats) in enumerate(asked):
                lists = [
                    (int(r), row[ends[t] : ends[t + 1]], impact[ends[t] : ends[t + 1]])
                    for t, r in zip(terms, repeats)
                    if ends[t] < ends[t + 1] and weight[t] > 0
                ]
                floor = -best[q][-1][0] if len(best[q]) == k else 1
                left, scores = _resolve(lists, len(sizes), k, floor)
                new = [(-s, i is None, i) for s, i in zip(scores.tolist(), ids.take(pa.array(left)).to_pylist()) if s > 0]
                best[q] = sorted(best[q] + new, key=lambda x: x[: 2 if x[1] else 3])[:k]
        if kind is not None:
            rows = [(q, i, -s) for q, found in enumerate(best) for s, _, i in found]
            at = pa.array([r[0] for r in rows], pa.int32())
            columns = [at, items.take(at), pa.array([r[1] for r in rows], kind), pa.array([r[2] for r in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"query int, item_id {item_type}, doc_id {doc_type}, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score: the ``k`` best documents of every query.

    ``queries`` has item_id and text. Equal scores rank by doc_id, NULL last, and
    documents without a term of the query aren't ranked. NULL texts have no terms.
    Every row of ``queries`` is a query with ranks of its own and every row of
    ``docs`` a document, also where ids repeat.
    """
    passes = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    blocks = [queries.where(part == i).select("item_id", "text").toArrow() for i in range(passes)]
    item_type = queries.schema["item_id"].dataType.simpleString()
    found = [_search_block(docs, block, item_type, k).withColumn("pass", F.lit(i)) for i, block in enumerate(blocks)]
    order = Window.partitionBy("pass", "query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
