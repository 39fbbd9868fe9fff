"""Word counting on DataFrames: tokens, counts, top-k lists, distinct counts.

Tokenising is ``split`` + ``explode`` on the JVM (no Python per token).
Counting is a grouped count: each task combines its own tokens first, so a
very frequent word ("the") costs one row per task in the shuffle. Top-k
lists are planned as ``TakeOrderedAndProject`` (globally) or a partial
``WindowGroupLimit`` (per file): no full sort of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.tokens import SEPARATOR_CLASS, split_pieces
from reelstat.session import cut_lineage


def tokens(df: DataFrame, text: str, keep: Sequence[str] = (), name: str = "token") -> DataFrame:
    """One row per token occurrence of ``text``, with the ``keep`` columns."""
    pieces = df.select(*keep, F.explode(split_pieces(F.col(text))).alias(name))
    return pieces.where(F.col(name) != F.lit(""))


def line_tokens(df: DataFrame, line_id: str = "line_id", text: str = "line") -> DataFrame:
    """line_id, 1-based position and token for every token occurrence.

    Only the first piece can be an empty leading one; when it is, every
    later piece moves up one position.
    """
    pieces = df.select(
        line_id,
        split_pieces(F.col(text)).alias("_pieces"),
        F.when(F.col(text).rlike("^" + SEPARATOR_CLASS), 0).otherwise(1).alias("_first"),
    )
    exploded = pieces.select(line_id, "_first", F.posexplode("_pieces").alias("_pos", "token"))
    return exploded.where(F.col("token") != F.lit("")).select(
        line_id, (F.col("_pos") + F.col("_first")).cast("int").alias("position"), "token"
    )


def word_counts(token_rows: DataFrame, token: str = "token") -> DataFrame:
    """word and count: occurrences of every distinct token (compared by code points)."""
    return token_rows.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word ascending."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def top_words_per_group(token_rows: DataFrame, group: str, k: int = 10, token: str = "token") -> DataFrame:
    """Per group: rank (1..k), word and count, by count desc then word asc."""
    counts = token_rows.groupBy(group, F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("count"))
    window = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "count")


def distinct_word_count(token_rows: DataFrame, token: str = "token") -> DataFrame:
    """One row: tokens (occurrences) and distinct_words (exact)."""
    per_word = word_counts(token_rows, token)
    return per_word.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def approx_distinct_words(token_rows: DataFrame, token: str = "token", relative_error: float = 0.01) -> DataFrame:
    """One row: distinct_words_estimate from a HyperLogLog++ sketch per task."""
    return token_rows.agg(
        F.approx_count_distinct(F.col(token), relative_error).cast("double").alias("distinct_words_estimate")
    )


def approx_top_words(token_rows: DataFrame, k: int = 10, token: str = "token") -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are exact: each task combines its own tokens and spills when its
    hash table outgrows memory, so memory per task stays bounded while the
    answer carries no estimation error.
    """
    return top_words(word_counts(token_rows, token), k)


def characteristic_words(token_rows: DataFrame, group: str, k: int = 10, token: str = "token") -> DataFrame:
    """Per group: the ``k`` words that set it apart from the other groups.

    A word scores its count in the group times ln(groups / groups with the word),
    so a word of every group scores 0 and is left out. Ordered by score desc, then
    word. The counts are written once, since they serve the groups per word as well.
    """
    counts = token_rows.groupBy(group, F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("count"))
    counts = cut_lineage(counts)
    n_groups = counts.agg(F.count_distinct(group)).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_groups")).where(F.col("_groups") < n_groups)
    weight = F.log(F.lit(float(n_groups)) / F.col("_groups"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("count") * weight, 6)).where(F.col("score") > 0)
    window = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select(group, "rank", "word", "count", F.col("_groups").alias("files"), "score")
