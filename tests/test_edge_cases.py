"""Small hand-built tables covering the edge rules of cleaning, ranking, trends,
tokenising and counting. All rows are invented for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstat.operators import cleaning, counters, profiling, ranking, stats, trends, words
from reelstat.operators.ordering import count_preceding

MOVIE_SCHEMA = (
    "movie_id BIGINT, title STRING, year DOUBLE, rating_score DOUBLE, rating_count BIGINT, "
    "genres STRING, countries STRING, directors STRING"
)
MOVIES = [
    (1, "A", 1990.0, 9.0, 100, "Drama", "US", "d1"),
    (2, "B", 2024.0, 9.0, 100, "Drama", "US", "d2"),
    (3, "C", 1989.0, 9.0, 50, "Drama", "US", "d1"),
    (4, None, 1990.0, 8.0, 10, "Comedy", "US", "d3"),
    (5, "E", 2025.0, 7.0, 10, "Comedy", "US", "d3"),
    (6, "F", 2000.0, None, 30, "Drama", "CN", "d4"),
    (7, "G", 2000.0, 1.0, 5, None, "CN", "d4"),
    (8, "H", 2024.5, 9.5, None, "\\N", "CN", "d5"),
    (9, "I", None, 6.5, 20, "NaN", "US/CN", None),
    (10, "J", 1994.7, 6.5, 40, "Drama", None, "d6"),
    (11, "K", 1994.0, 7.0, 60, "", None, "d6"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(MOVIES, MOVIE_SCHEMA)


@pytest.fixture(scope="module")
def movies(raw):
    return cleaning.clean_movies(raw)


def test_missing_profile_counts(raw):
    got = {r["column_name"]: r["missing_count"] for r in profiling.missing_profile(raw).collect()}
    assert got == {
        "movie_id": 0, "title": 1, "year": 1, "rating_score": 1, "rating_count": 1,
        "genres": 4, "countries": 2, "directors": 1,
    }


def test_cleaning_imputes_then_drops(movies):
    rows = {r["movie_id"]: r for r in movies.collect()}
    assert len(rows) == 10 and 7 not in rows
    assert rows[6]["rating_score"] == pytest.approx(7.25)
    assert rows[11]["genres"] == ""


def test_statistics(movies):
    got = {r["column_name"]: r for r in stats.describe_columns(movies, ["rating_score", "rating_count"]).collect()}
    score, votes = got["rating_score"], got["rating_count"]
    assert (round(score["mean"], 4), round(score["stddev"], 4), score["min"], score["max"]) == (7.875, 1.1622, 6.5, 9.5)
    assert (round(votes["mean"], 4), round(votes["stddev"], 4), votes["min"], votes["max"]) == (46.6667, 34.641, 10.0, 100.0)


def test_group_leaderboard_keeps_null_group(movies):
    got = [tuple(r) for r in ranking.group_leaderboard(movies, "countries", min_rows=2).collect()]
    assert got == [("US", 5, 8.4), ("CN", 2, 8.38), (None, 2, 6.75)]


def test_popular_top_rated_order(movies):
    got = ranking.top_rows(
        movies, F.col("rating_score") >= 9.0,
        [F.col("rating_count").desc_nulls_last(), F.col("movie_id").asc()], ["movie_id"],
    )
    assert [r[0] for r in got.collect()] == [1, 2, 3, 8]


def test_yearly_trends(movies):
    assert [tuple(r) for r in trends.yearly_trend(movies).collect()] == [
        (1990, 2, 8.5), (1994, 2, 6.75), (2000, 1, 7.25), (2024, 1, 9.0)
    ]
    titled = [(r[0], r[1]) for r in trends.yearly_title_trend(movies).collect()]
    assert titled == [(1990, 1), (1994, 2), (2000, 1), (2024, 1)]


def test_best_per_group_keeps_ties(movies):
    got = ranking.best_per_group(movies, "countries", ["movie_id"], min_rows=2).collect()
    assert [tuple(r) for r in got] in (
        [("CN", 1, 8), ("CN", 2, 6), ("US", 1, 1), ("US", 1, 2), ("US", 2, 3), ("US", 3, 4)],
        [("CN", 1, 8), ("CN", 2, 6), ("US", 1, 2), ("US", 1, 1), ("US", 2, 3), ("US", 3, 4)],
    )


def test_full_dense_rank_matches_window(movies):
    from pyspark.sql import Window

    rows = movies.where(F.col("countries").isNotNull())
    got = {r["movie_id"]: r["rank"] for r in ranking.dense_rank_within(rows, "countries", "rating_score", "rating_count").collect()}
    window = Window.partitionBy("countries").orderBy(*ranking.ranking_order("rating_score", "rating_count"))
    want = {r["movie_id"]: r["r"] for r in rows.withColumn("r", F.dense_rank().over(window)).collect()}
    assert got == want


@pytest.mark.parametrize(
    "values,schema,expected",
    [
        ([None, None], "double", [7.0, 7.0]),
        ([0.0, None], "double", [0.0, 7.0]),
        ([7, 8, None], "bigint", [7.0, 8.0, 7.5]),
        ([6.0, float("nan"), None], "double", [6.0, 6.0, 6.0]),
        (["6", "junk", "9"], "string", [6.0, 7.5, 9.0]),
    ],
)
def test_mean_imputation_cases(spark, values, schema, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, s {schema}")
    got = [r["s"] for r in cleaning.impute_mean(df, "s").orderBy("i").collect()]
    assert got == expected


def test_imputation_without_fallback_leaves_nulls(spark):
    df = spark.createDataFrame([(1, None)], "i INT, s DOUBLE")
    assert cleaning.impute_mean(df, "s", fallback=None).collect()[0]["s"] is None


def test_constant_fill(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 2.0)], "i INT, s DOUBLE")
    got = [r["s"] for r in cleaning.fill_constant(df, {"s": 0.5}).orderBy("i").collect()]
    assert got == [0.5, 0.5, 2.0]


# Whitespace of every kind, NULL text, CJK and a control character that is not a separator.
TEXT_LINES = ["a b  a", "\tA a,\u3000b\u00a0c ", "", "   ", None, "\u6570\u636e\u5206\u6790 b", "x\x1fy", "z\u200bw\x1cv\u2028u"]


def test_tokens_follow_python_split(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXT_LINES)], "line_id BIGINT, line STRING")
    got = {(r["word"], r["count"]) for r in words.word_counts(words.tokens(df, "line")).collect()}
    want = {}
    for text in TEXT_LINES:
        for token in (text or "").split():
            want[token] = want.get(token, 0) + 1
    assert got == set(want.items())
    positions = [(r["line_id"], r["position"], r["token"]) for r in words.line_tokens(df).orderBy("line_id", "position").collect()]
    expected = [(i, p + 1, tok) for i, t in enumerate(TEXT_LINES) for p, tok in enumerate((t or "").split())]
    assert positions == expected


def test_empty_event_table_counts_zero(spark):
    empty = spark.createDataFrame([], "event_id BIGINT, ts TIMESTAMP_NTZ")
    assert counters.total(empty).collect()[0][0] == 0
    assert counters.daily_counts(empty).count() == 0


def test_running_count_spans_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("ts"), F.col("id").alias("event_id"))
    got = counters.running_count(df, [F.col("ts"), F.col("event_id")], "n").orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(1, 5001))
    keys = [(r["ts"], r["event_id"]) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_count_preceding_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (i, None if rng.random() < 0.05 else rng.randrange(40), int(rng.random() < 0.3))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "request_id BIGINT, ts BIGINT, kind INT")
    order = [F.col("ts"), F.col("kind"), F.col("request_id")]
    got = {
        r["request_id"]: r["before"]
        for r in count_preceding(df, order, F.col("kind") == 0, "before", partitions=partitions).collect()
    }

    def key(row):
        return (row[1] is not None, row[1] if row[1] is not None else 0, row[2], row[0])

    events = sorted(key(r) for r in rows if r[2] == 0)
    want = {r[0]: sum(1 for e in events if e < key(r)) for r in rows if r[2] == 1}
    assert got == want
