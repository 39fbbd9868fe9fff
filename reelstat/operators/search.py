"""A word index of a table, and ranked answers to search phrases from it.

The index is three parquet tables in one folder: ``postings`` (term, key, its
occurrences and the row's number of terms), ``rows`` (key and the columns to show)
and ``totals``. A search reads only the postings of its own terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.session import new_run_folder
from reelstat.sources.sinks import write_and_reread

TERM = r"[\p{L}\p{M}\p{N}]+"
FILE_POSTINGS = 2_000_000


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def _counted(words: Column) -> Column:
    """The distinct words, each as ``term`` with its ``occurrences``: the runs of the sorted words."""

    def runs(words: Column) -> Column:
        ends = F.transform(words, lambda w, i: F.when(~w.eqNullSafe(F.get(words, i + 1)), i + 1))

        def count(ends: Column) -> Column:
            n = lambda end, i: (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("bigint")
            return F.transform(ends, lambda end, i: F.struct(F.get(words, end - 1).alias("term"), n(end, i).alias("occurrences")))

        return F.flatten(F.transform(F.array(F.filter(ends, F.isnotnull)), count))

    # One-element arrays bind a value to a name, so that it is computed once.
    return F.flatten(F.transform(F.array(F.sort_array(words)), runs))


def write_index(df: DataFrame, key: str, texts: Sequence[str], show: Sequence[str], path: str) -> None:
    """Index the words of the ``texts`` columns of ``df``, whose ``key`` is unique.

    Words are runs of letters, marks and numbers, whatever their case. Postings
    are ordered by term, so that a search skips the files and row groups of others;
    a very frequent term is spread over several files. Words are counted within
    their row and files hold about ``FILE_POSTINGS`` each, so that a task's
    memory doesn't grow with the table.
    """
    words = df.select(key, *show, F.transform(_terms(F.concat_ws(" ", *texts)), F.lower).alias("_words"))
    counted = words.select(key, *show, F.size("_words").alias("_terms"), _counted(F.col("_words")).alias("_counted"))
    counted = write_and_reread(counted, new_run_folder(df.sparkSession, "counted-words"))
    counted.select(key, *show).write.parquet(f"{path}/rows")
    counted.agg(F.count(F.lit(1)).alias("rows"), F.avg("_terms").alias("mean_terms")).write.parquet(f"{path}/totals")
    files = 1 + (counted.agg(F.sum(F.size("_counted"))).first()[0] or 0) // FILE_POSTINGS
    postings = counted.select(key, F.col("_terms").alias("terms"), F.inline("_counted")).select("term", key, "terms", "occurrences")
    postings.repartitionByRange(files, "term", key).sortWithinPartitions("term", key).write.parquet(f"{path}/postings")


def search_index(spark: SparkSession, path: str, key: str, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """phrase, rank, ``key``, the shown columns and score of the ``k`` best rows per phrase.

    Scores follow BM25 (k1 = 1.2, b = 0.75), rounded to 6 decimals; equal ones go
    by key. A phrase's repeated terms count once. Phrases without a hit give no rows.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(_terms(F.col("phrase"))).alias("term")).select("phrase", F.lower("term").alias("term")).distinct()
    asked = [tuple(r) for r in asked.collect()]  # the caller's own words
    found = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(sorted({term for _, term in asked})))
    total = spark.read.parquet(f"{path}/totals").first()
    spread = found.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    weight = F.log(1 + (total["rows"] - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    length = F.col("terms") / F.lit(total["mean_terms"] or 1.0)
    part = weight * 2.2 * F.col("occurrences") / (F.col("occurrences") + 0.3 + 0.9 * length)
    wanted = spark.createDataFrame(asked, "phrase string, term string").join(F.broadcast(spread), "term")
    scored = found.join(F.broadcast(wanted), "term").groupBy("phrase", key).agg(F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), F.asc(key))
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    rows = spark.read.parquet(f"{path}/rows")
    shown = [c for c in rows.columns if c != key]
    return rows.join(F.broadcast(top), key).select("phrase", "rank", key, *shown, "score")
