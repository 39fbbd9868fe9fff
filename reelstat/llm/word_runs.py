"""Periodic runs of words, found with string synchronising sets.

A run is a maximal stretch of words that repeats with its smallest period at
least four times. Stretches with a period under four are found by comparing the
words with themselves one, two and three places on. For every longer period some
power of two, the scale, is at most the period and more than half of it:

* A position is selected if the least hash among the fragments of that length
  starting from it to one scale on is that of the first or the last fragment.
  Equal surroundings select equal positions, and one of any ``scale`` neighbouring
  positions is selected.
* Fragments inside stretches of a far smaller period, known from the scales
  before, take no part, which keeps the selection sparse.
* So a run holds a selected position that is selected again one period on, where
  the same words follow. Neighbouring selected positions with the same words after
  them propose their distance as a period, and comparing words confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.word_batches import word_codes

REPEATS = 4
BLOCK_WORDS = 1 << 18  # texts are searched together up to this many words; a longer one is searched alone
NOWHERE = np.uint64(2**64 - 1)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` values from each place on, in linear time: a window
    is the end of one block of ``width`` values and the start of the next."""
    n = len(values)
    blocks = np.full((n // width + 2) * width, NOWHERE)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ends[:n], starts[width - 1 : n + width - 1])


def _matching(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal those ``period`` places later."""
    done, step = 0, 64
    while True:
        later = words[at + done + period : at + done + period + step]
        differ = np.flatnonzero(words[at + done : at + done + len(later)] != later)
        if len(differ):
            return done + int(differ[0])
        if len(later) < step:
            return done + len(later)
        done, step = done + step, 2 * step


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, REPEATS):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= (REPEATS - 1) * period].tolist():
            yield start, end + period, period


def _proposed(words: np.ndarray, hashes: np.ndarray, scale: int, known: dict) -> Iterator[tuple[int, int]]:
    """Places and distances in ``scale`` to twice that, where the same words follow."""
    n = len(words) - 2 * scale + 1
    change = np.zeros(len(words) + 1, np.int64)
    for (start, end), period in known.items():
        if REPEATS * period <= scale <= end - start:
            change[start] += 1
            change[end - scale + 1] -= 1
    fragments = np.where(np.cumsum(change)[: len(hashes)] > 0, NOWHERE, hashes)
    least = _least_of_next(fragments, scale + 1)[:n]
    at = np.flatnonzero((least != NOWHERE) & ((fragments[:n] == least) | (fragments[scale : scale + n] == least)))
    following = _mix(hashes[at]) + hashes[at + scale]
    order = np.argsort(following, kind="stable")
    apart = np.diff(at[order])
    good = (following[order[1:]] == following[order[:-1]]) & (apart >= scale) & (apart < 2 * scale)
    places = at[order[:-1]][good]
    in_order = np.argsort(places)
    return zip(places[in_order].tolist(), apart[good][in_order].tolist())


def find_runs(words: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """Smallest period of every (start, end) that repeats ``REPEATS`` times, where
    no run is longer than ``longest``."""
    runs: dict[tuple[int, int], int] = {}
    for start, end, period in _short_periods(words):
        runs.setdefault((start, end), period)
    scale, hashes = 1, _mix(words.astype(np.uint64) + np.uint64(1))
    while 2 * REPEATS * scale <= longest:
        hashes = _mix(_mix(hashes[:-scale]) + hashes[scale:])
        scale *= 2
        if scale < REPEATS:
            continue
        reached: dict[int, int] = {}  # by period, the end of the last stretch
        for at, period in _proposed(words, hashes, scale, runs):
            if at + period < reached.get(period, 0):
                continue
            end = at + period + _matching(words, at, period)
            back = len(words) - at - period
            start = at - _matching(words[::-1], back, period)
            reached[period] = end
            if end - start >= REPEATS * period:
                runs[start, end] = min(period, runs.get((start, end), period))
    return runs


def _blocks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Neighbouring texts that together have up to ``BLOCK_WORDS`` words."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_WORDS, "right")) - 1)
        yield first, last
        first = last


def collapse_runs(docs: DataFrame, least_words: int = 6) -> DataFrame:
    """doc_id, runs and text, one row for every row of ``docs``.

    ``runs`` lists each run of at least ``least_words`` words as start, length and
    period, counted in words from 0, by start and then period. ``text`` has the
    words left when every run keeps its first period only, joined by one space.
    Words are separated by ASCII white space and equal only if identical. NULL and
    empty texts have no runs and an empty text. Rows that repeat an id stay apart.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, starts, distinct = word_codes(batch.column(1))
            for first, last in _blocks(starts):
                begin, sizes = starts[first:last], np.diff(starts[first : last + 1])
                # A number of its own after every text keeps runs inside texts.
                here = starts[first:last] - starts[first] + np.arange(last - first)
                ends = here + sizes
                words = np.empty(int(sizes.sum()) + last - first, np.int64)
                between = np.zeros(len(words), bool)
                between[ends] = True
                words[between] = len(distinct) + np.arange(last - first)
                words[~between] = codes[begin[0] : starts[last]]
                found = [[] for _ in sizes]
                change = np.zeros(len(words) + 1, np.int64)
                for (start, end), period in sorted(find_runs(words, int(sizes.max())).items(), key=lambda r: (r[0][0], r[1])):
                    if end - start >= least_words:
                        text = int(np.searchsorted(here, start, "right")) - 1
                        found[text].append({"start": start - int(here[text]), "length": end - start, "period": period})
                        change[start + period] += 1
                        change[end] -= 1
                kept = (np.cumsum(change)[:-1] == 0) & ~between
                offsets = np.concatenate([[0], np.cumsum(kept)])[np.append(here, len(words))]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), distinct.take(pa.array(words[kept])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(found, RUNS), pc.binary_join(lists, " ")],
                    ["doc_id", "runs", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return docs.select("doc_id", "text").mapInArrow(search, shape)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: n_runs, the run that repeats most often (start, length, period,
    exponent_milli; NULL without runs) and digests of all runs and of the text left.

    Of runs that repeat equally often the first counts, then the shorter period.
    """

    def better(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.aggregate("runs", none, better))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
