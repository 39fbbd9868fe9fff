"""Removal of lines that many documents share.

Line digests with their document counts are kept as sorted runs in levels.
A new batch anti-joins the digests that the runs already prove common and
adds the rest as a run; a full level is merged into one run of the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import BLANKS, lower_ascii, materialise, row_key, text_of

BATCHES = 4


def _line_digests(lines: Column) -> Column:
    """Hex digest of each trimmed, lower-cased line; NULL for a blank line.

    Text rather than bytes, since ``array_distinct`` compares all pairs of bytes.
    """
    keys = F.transform(lines, lambda line: F.btrim(lower_ascii(line), F.lit(BLANKS)))
    return F.transform(keys, lambda key: F.when(key != "", F.md5(key)))


class LineRuns:
    """Levelled sorted runs of (digest, n_docs)."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("digest").agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """Digests found in at least ``min_docs`` documents so far."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select("digest")

    def add(self, counts: DataFrame) -> None:
        """Add a batch of (digest, n_docs), one row per digest."""
        if any(self.levels):
            counts = counts.join(self.common().hint("merge"), "digest", "left_anti")
        self.levels[0].append(materialise(counts.sort("digest"), "line-run"))
        for depth in range(len(self.levels)):
            if len(self.levels[depth]) >= self.fanout:
                merged = materialise(self._merged(self.levels[depth]).sort("digest"), "line-run")
                self.levels[depth] = []
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without outer ASCII blanks, A-Z lower-cased;
    blank lines always stay. NULL text is one empty line. Every row counts
    as a document. Returns the input columns with ``text`` replaced, plus
    ``n_lines`` (before dropping) and ``n_dropped``.
    """
    lines = F.split(text_of(), "\n")
    digests = _line_digests(lines)
    # Keys first, lines after: what stands beside an explode is computed for every line.
    per_doc = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(BATCHES)).alias("batch"), F.array_distinct(digests).alias("digests"))
    per_doc = per_doc.select("batch", F.explode("digests").alias("digest")).where("digest is not null").withColumn("digest", F.unhex("digest"))
    counts = materialise(per_doc.groupBy("batch", "digest").agg(F.count(F.lit(1)).alias("n_docs")), "line-counts")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(BATCHES):
        runs.add(counts.where(F.col("batch") == batch).drop("batch"))
    common = materialise(runs.common(), "common-lines")

    places = docs.select(row_key().alias("_row"), digests.alias("digests")).select("_row", F.posexplode("digests").alias("_at", "digest"))
    places = places.where("digest is not null").withColumn("digest", F.unhex("digest"))
    drops = places.join(common, "digest").groupBy("_row").agg(F.sort_array(F.collect_set("_at")).alias("_drops"))
    marked = docs.withColumn("_row", row_key()).join(materialise(drops, "line-drops"), "_row", "left")
    marked = marked.withColumn("_lines", lines).withColumn("_drops", F.coalesce("_drops", F.array().cast("array<int>")))
    # One byte for each line up to the last dropped one, "1" where it goes: bytes are looked up in constant time.
    gap = lambda at, i: at - F.coalesce(F.get("_drops", i - 1), F.lit(-1)) - 1
    marks = F.array_join(F.transform("_drops", lambda at, i: F.concat(F.repeat(F.lit("0"), gap(at, i)), F.lit("1"))), "")
    text = F.struct(F.col("_lines").alias("lines"), marks.cast("binary").alias("marks"))
    stays = lambda marks: lambda _, i: F.substring(marks, i + 1, F.lit(1)) != F.lit("1").cast("binary")
    # The one-element array binds lines and marks to names, so that a text is split once and not for every line.
    kept = F.flatten(F.transform(F.array(text), lambda t: F.filter(t["lines"], stays(t["marks"]))))
    return marked.select(
        *[F.array_join(kept, "\n").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.size("_drops").cast("bigint").alias("n_dropped"),
    )
