"""MinHash near-duplicate detection with an inverted index of signature coordinates.

Every distinct shingle set is posted under its (coordinate, value) pairs. Two
sets that agree in ``MATCHES`` coordinates still agree in one after each skips
its ``MATCHES - 1`` most frequent postings, so long postings are merged only
where nothing rarer can find the pair. Candidates are confirmed on full sets.

Each posting list is first compared with one of its sets, which links most of a
group of copies. Where a list still holds several groups, its sets go into a
second index by their rarest shingles, which finds every remaining link: texts
that share a long passage but little else never meet there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import lower_ascii, materialise, rows_among, rows_not_among, text_of
from reelstat.llm.components import connected_components

COORDINATES, MATCHES = 64, 30  # at similarity 0.75, 48 agree on average; under 30 in about four pairs of ten million
SPACES = r"[ \t\n\x0B\f\r]+"
_FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; fewer words are one shingle."""
    if len(words) == 0:
        return np.empty(0, np.uint64)
    hashed = np.asarray(words, dtype=np.int64).view(np.uint64)
    width = min(width, len(hashed))
    total = np.full(len(hashed) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total) + hashed[i : i + len(total)]
    return np.unique(_mix(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, _mix(shingles[i : i + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def _word_hashes(docs: DataFrame) -> DataFrame:
    words = F.filter(F.split(lower_ascii(text_of()), SPACES), lambda w: w != "")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def _divided(postings: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings, with their ``group`` so far, of the lists that hold several groups;
    and of these the ones outside the list's largest group, with that group
    (``main``) and one member of it (``probe``)."""
    placed = postings.join(groups, F.col("id") == F.col("node"), "left")
    placed = placed.select(*postings.columns, F.coalesce("component", "id").alias("group"))
    placed = materialise(placed, "grouped-postings")
    coordinate = F.shiftright("posting", 32)
    parts = placed.groupBy("posting", "group").agg(
        F.count(F.lit(1)).alias("n_sets"), F.min(F.struct(F.xxhash64("id", coordinate).alias("draw"), "id")).alias("drawn")
    )
    largest = F.max(F.struct("n_sets", "group", F.col("drawn.id").alias("probe")))
    lists = parts.groupBy("posting").agg(largest.alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    lists = lists.select("posting", F.col("largest.group").alias("main"), F.col("largest.probe").alias("probe"))
    members = placed.join(materialise(lists, "divided-lists"), "posting")
    return members, members.where("group <> main")


def _rarest_shingles(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """posting, id, n, near: each set's rarest shingles, of which linked sets share one.

    A set linked with a smaller or equal one shares a shingle that is among
    its own rarest and ``near`` the front of the smaller set's.
    """

    def shingles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["doc_id"], "value": [shingle_set(w, width).view(np.int64) for w in frame["words"]]})

    sets = _word_hashes(docs).dropDuplicates(["doc_id"]).mapInPandas(shingles, "id bigint, value array<bigint>")
    each = materialise(sets.select("id", F.explode("value").alias("value")), "shingles")
    common = each.groupBy("value").agg(F.count(F.lit(1)).alias("n_sets"))
    ranked = each.join(common, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n_sets", "value"))).alias("all"))
    n = F.size("all")
    front = ranked.select("id", n.alias("n"), F.posexplode(F.slice("all", F.lit(1), (n + 1 - F.ceil(n * percent / 100)).cast("int"))))
    near = F.col("pos") < F.col("n") + 1 - F.ceil(F.col("n") * 2 * percent / (100 + percent))
    return front.where("col.n_sets > 1").select(F.col("col.value").alias("posting"), "id", "n", near.alias("near"))


def _pairs_across_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Sets (a, b) of one list that aren't in one group and may be linked by their sizes."""
    members, strays = _divided(postings, groups)
    other = members.select("posting", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "near", "group")])
    fit = (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent) & F.when(F.col("n") <= F.col("other_n"), F.col("near")).otherwise(F.col("other_near"))
    once = (F.col("other_group") == F.col("main")) | (F.col("id") < F.col("other_id"))
    met = strays.join(other, "posting").where((F.col("group") != F.col("other_group")) & once & fit)
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def link_near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; the smallest id of a component is its id and stays. Texts
    without words are linked with nothing. Rows that repeat an id are one
    document to the links.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, words in zip(frame["doc_id"], frame["words"]):
                s = shingle_set(words, width)
                key = [int(np.bitwise_xor.reduce(s, initial=0).view(np.int64)), int(_mix(s).sum(dtype=np.uint64).view(np.int64))]
                rows.append((doc, len(s), key, signature(s) if len(s) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "key", "sig"])

    signed = materialise(_word_hashes(docs).mapInPandas(sign, "doc_id bigint, n bigint, key array<bigint>, sig array<int>"), "signatures")
    classes = signed.where("n > 0").groupBy("n", "key").agg(F.min("doc_id").alias("id"))
    classes = materialise(classes, "shingle-classes")
    sets = signed.join(classes.select(F.col("id").alias("doc_id"), "n", "key"), ["doc_id", "n", "key"]).dropDuplicates(["doc_id"])
    sets = materialise(sets.select(F.col("doc_id").alias("id"), "n", "sig"), "signed-classes")

    # A posting is one number: the coordinate, then 31 bits of value.
    posted = sets.select("id", F.posexplode("sig").alias("at", "value"))
    posted = posted.select("id", (F.shiftleft(F.col("at").cast("bigint"), 32) + F.col("value")).alias("posting"))
    lists = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("long"), F.min("id").alias("first")).where("long > 1")
    shared = posted.join(materialise(lists, "postings"), "posting")
    ranked = shared.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("long", "posting", "first"))).alias("all"))
    rare = ranked.where(F.size("all") >= MATCHES).select(
        "id", F.explode(F.slice("all", F.lit(1), F.size("all") - MATCHES + 1)).alias("p")
    )
    rare = materialise(rare.select("id", "p.posting", "p.first"), "rare-postings")

    side = lambda c: sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("sig").alias(f"sig_{c}"))
    agree = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda same: same))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            linked = []
            for x, y in zip(frame["words_a"], frame["words_b"]):
                x, y = shingle_set(x, width), shingle_set(y, width)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[np.array(linked, bool), ["a", "b"]]

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that agree in enough coordinates and then on their full sets."""
        likely = pairs.join(side("a"), "a").join(side("b"), "b")
        likely = likely.where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (agree >= MATCHES))
        likely = materialise(likely.select("a", "b"), "likely-pairs")
        wanted = materialise(likely.select("a").unionAll(likely.select("b")).distinct(), "paired-ids")
        words = _word_hashes(rows_among(docs, F.col("doc_id"), wanted)).dropDuplicates(["doc_id"])
        words = materialise(words, "paired-words")
        text = lambda c: words.select(F.col("doc_id").alias(c), F.col("words").alias(f"words_{c}"))
        return likely.join(text("a"), "a").join(text("b"), "b").mapInPandas(compare, "a bigint, b bigint")

    def ordered(a: Column, b: Column) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def regrouped(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return connected_components(known.unionAll(confirmed(pairs)))

    first = materialise(rare.where("id <> first").select(*ordered(F.col("first"), F.col("id"))).distinct(), "candidates")
    groups = connected_components(confirmed(first))
    postings = rare.select("posting", "id")
    _, strays = _divided(postings, groups)
    probed = strays.select(*ordered(F.col("id"), F.col("probe"))).distinct().join(first, ["a", "b"], "left_anti")
    groups = regrouped(groups, materialise(probed, "candidates"))
    members, _ = _divided(postings, groups)
    open_sets = materialise(members.select("id").distinct(), "divided-sets")
    rarest = _rarest_shingles(rows_among(docs, F.col("doc_id"), open_sets), percent, width)
    groups = regrouped(groups, materialise(_pairs_across_groups(rarest, groups, percent), "candidates"))
    rows = signed.select("doc_id", "n", "key").join(classes, ["n", "key"], "left").join(groups, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id", "doc_id")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged."""
    gone = materialise(link_near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicates")
    return rows_not_among(docs, F.col("doc_id"), gone)
