"""Detection of benchmark text in documents.

Benchmark windows form a broadcast table of hashes with their words; document
windows are hashed in the same stage and verified word by word on a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import lower_ascii, materialise, row_key, rows_not_among, text_of

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 256 << 20


def _words() -> Column:
    """Runs of digits, a-z and non-ASCII characters of the lower-cased text."""
    return F.filter(F.split(lower_ascii(text_of()), BETWEEN_WORDS), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct windows (hash, window, span) with the ids of the items that hold them.

    An item with fewer words than ``width``, but at least one, is one window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words().alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width, F.lit(0))
    windows = items.select("item_id", F.explode(F.sequence(F.lit(0), last)).alias("at"), "words")
    windows = windows.select("item_id", F.slice("words", F.col("at") + 1, width).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("window").alias("hash"), "window", F.size("window").alias("span"), "items"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: ``_row``, doc_id, n_words, n_hit, item_ids (sorted) and contaminated.

    A word is hit when it lies inside any occurrence of a benchmark window.
    NULL and empty texts have no words. Rows repeating id and text answer once.
    """
    windows = materialise(benchmark_windows(benchmark, width), "benchmark-windows")
    spans = [r[0] for r in windows.select("span").distinct().collect()] or [width]  # at most ``width`` numbers
    size = windows.agg(F.sum(F.length(F.array_join("window", " ")) + 16 * F.size("window") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        windows = F.broadcast(windows)
    words = docs.select(row_key().alias("_row"), "doc_id", _words().alias("words"))
    starts = words.select(
        "_row", "doc_id", "words", F.explode(F.array(*[F.lit(s) for s in sorted(spans)])).alias("length")
    ).select("_row", "doc_id", "words", "length", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - F.col("length"), F.lit(-1)))).alias("at"))
    # Start -1 matches nothing and carries the document's word count.
    window = F.when(F.col("at") >= 0, F.slice("words", F.greatest(F.col("at"), F.lit(0)) + 1, F.col("length")))
    # Each row carries its own window, not all words, so that a shuffle grows with the text's length alone.
    probe = starts.select("_row", "doc_id", F.size("words").alias("n_words"), "at", "length", window.alias("words_here"))
    probe = probe.withColumn("probe", F.xxhash64("words_here"))
    joined = probe.join(windows, (F.col("probe") == F.col("hash")) & (F.col("words_here") == F.col("window")), "left")
    found = joined.where("at = -1 or hash is not null").select("_row", "doc_id", "n_words", "at", "length", "items")
    hits = F.collect_set(F.when(F.col("at") >= 0, F.struct("at", "length")))
    per_doc = found.groupBy("_row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").cast("bigint").alias("n_words"),
        F.array_sort(hits).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))

    def cover(seen: Column, h: Column) -> Column:
        end = F.greatest(seen["end"], h["at"] + h["length"])
        return F.struct(end.alias("end"), (seen["hit"] + end - F.greatest(seen["end"], h["at"])).alias("hit"))

    # A later start never ends before an earlier one begins, so the covered words add up in order.
    counted = F.aggregate("hits", state, cover, lambda s: s["hit"]).cast("bigint")
    return per_doc.select("_row", "doc_id", "n_words", counted.alias("n_hit"), "item_ids", (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, columns unchanged."""
    bad = materialise(find_contamination(docs, benchmark, width).where("contaminated").select("_row"), "contaminated")
    return rows_not_among(docs, row_key(), bad)
