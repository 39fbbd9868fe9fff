"""Removal of passages that repeat across a corpus.

Units are sentences and lines. Their digests are grouped over all documents;
the earliest occurrence by (doc_id, position) stays. A later occurrence goes
when it stands in a run of repeated units long enough to be a passage, so
short phrases that recur by chance are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import BLANKS, lower_ascii, materialise, row_key, text_of

UNIT_END = r"(?<=[.!?\n])"


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Returns doc_id, text (without repeats), n_removed (units) and removed
    (the start and end of each removed span in the original text, code points).
    NULL text counts as empty; rows repeating id and text are treated alike.
    Only whole units count, so ``min_words`` is set well below the length of the
    passages to catch: their first and last sentences are often cut or edited.
    """
    units = F.split(text_of(), UNIT_END)
    digest = F.transform(units, lambda u: F.xxhash64(lower_ascii(F.btrim(u, F.lit(BLANKS)))))
    blank = F.xxhash64(F.lit(""))
    # Keys first, units after: what stands beside an explode is computed for every unit.
    spread = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), digest.alias("digests"))
    spread = spread.select("doc_id", "row", F.posexplode("digests").alias("at", "digest")).where(F.col("digest") != blank)
    place = F.struct("doc_id", "row", "at")
    first = spread.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = materialise(first.select("digest", "first"), "repeated-units")
    again = spread.join(first, "digest").where(~place.eqNullSafe(F.col("first")))
    again = again.groupBy("row").agg(F.collect_set("at").alias("again"))
    joined = docs.select("doc_id", text_of().alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    joined = joined.join(materialise(again, "unit-repeats"), "row", "left").drop("row")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = [_cut(t, a, min_words) for t, a in zip(frame["text"], frame["again"])]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "text": [k[0] for k in kept],
                    "n_removed": [k[1] for k in kept],
                    "removed": [k[2] for k in kept],
                }
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInPandas(cut, f"doc_id {id_type}, text string, n_removed bigint, removed array<array<bigint>>")


def _cut(text: str, again, min_words: int) -> tuple[str, int, list[list[int]]]:
    if again is None or len(again) == 0:
        return text, 0, []
    repeated, units = set(int(a) for a in again), re.split(UNIT_END, text)
    spans: list[list[int]] = []
    start = at = words = count = removed = 0
    for i, unit in enumerate([*units, None]):
        if unit is not None and (i in repeated or (count and not unit.strip())):
            start = at if not count else start
            words, count = words + len(unit.split()), count + 1
        elif count:
            if words >= min_words:
                spans.append([start, at])
                removed += count
            words = count = 0
        at += len(unit or "")
    kept, end = [], 0
    for a, b in spans:
        kept.append(text[end:a])
        end = b
    return "".join([*kept, text[end:]]), removed, spans
