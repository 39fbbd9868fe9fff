"""Visits, retention, rating histories, labels and characteristic words, against
reference SQL and hand-computed rows."""

from __future__ import annotations

import datetime
import math

import pytest

from reelstat.operators.labels import cell_labels
from reelstat.operators.requests import visitor_retention, visitor_visits
from reelstat.operators.snapshot import rating_history
from reelstat.operators.words import characteristic_words
from reelstat.plans import catalog, catalog_sql, visits, visits_sql, words, words_sql
from reelstat.sources.tables import VISIT_REQUESTS_SCHEMA
from tests.conftest import assert_same_rows

CASES = [
    ("visitor_visits", visits.visitor_visits, visits_sql.VISITOR_VISITS_SQL),
    ("visitor_retention", visits.visitor_retention, visits_sql.VISITOR_RETENTION_SQL),
    ("movie_rating_history", catalog.movie_rating_history, catalog_sql.MOVIE_RATING_HISTORY_SQL),
    ("movie_labels", catalog.movie_labels, catalog_sql.MOVIE_LABELS_SQL),
    ("characteristic_words", words.characteristic_words_per_file, words_sql.CHARACTERISTIC_WORDS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), sql, folder)


def at(text):
    return datetime.datetime.fromisoformat(f"2024-05-{text}")


def requests_of(spark, rows):
    """Invented requests: (request_id, session_id, ts, whether it is an increment)."""
    full = [
        (i, ts, ts, "pod", "/api/increment" if inc else "/api/stats", "POST" if inc else "GET", 200, 1.0, who, None)
        for i, who, ts, inc in rows
    ]
    return spark.createDataFrame(full, VISIT_REQUESTS_SCHEMA)


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    rows = [
        (1, "a", at("01T10:00"), True),
        (2, "a", at("01T10:30"), False),  # exactly 30 minutes later
        (3, "a", at("01T11:00:00.000001"), True),  # a microsecond more
        (3, "a", at("01T11:00:00.000001"), True),  # delivered twice
        (5, "A", at("01T10:10"), True),
        (6, None, at("01T10:10"), True),
        (4, "a", at("01T10:15"), True),  # logged late
    ]
    got = sorted(tuple(r) for r in visitor_visits(requests_of(spark, rows)).collect())
    assert got == [
        ("A", at("01T10:10"), at("01T10:10"), 1, 1),
        ("a", at("01T10:00"), at("01T10:30"), 3, 2),
        ("a", at("01T11:00:00.000001"), at("01T11:00:00.000001"), 1, 1),
    ]


def test_visits_of_odd_requests(spark):
    rows = [
        (None, "a", at("01T10:00"), True),
        (None, "a", at("01T10:00"), True),  # equal rows are one request, also without an id
        (1, "a", at("01T10:29"), True),
        (1, "a", at("01T10:31"), True),  # the id again at another time, in the next half hour
        (2, "a", None, True),  # a request without a time belongs to no visit
        (3, "", at("01T10:00"), False),
    ]
    got = sorted(tuple(r) for r in visitor_visits(requests_of(spark, rows)).collect())
    assert got == [("", at("01T10:00"), at("01T10:00"), 1, 0), ("a", at("01T10:00"), at("01T10:31"), 3, 3)]
    assert visitor_visits(requests_of(spark, [])).count() == 0


def test_half_hours_are_shuffled_without_their_end(spark):
    visits = visitor_visits(requests_of(spark, [(1, "a", at("01T10:00"), True)]))
    assert "named_struct(start" not in visits._jdf.queryExecution().optimizedPlan().toString()


def test_retention_counts_weeks_from_monday(spark):
    rows = [
        (1, "a", at("05T23:59"), True),  # a Sunday
        (2, "a", at("06T00:00"), True),  # the Monday after
        (3, "b", at("05T10:00"), True),
        (4, "b", at("20T10:00"), True),
        (5, "c", at("08T10:00"), True),
    ]
    got = sorted(tuple(r) for r in visitor_retention(requests_of(spark, rows)).collect())
    first, second = datetime.date(2024, 4, 29), datetime.date(2024, 5, 6)
    assert got == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 3, 1, 0.5), (second, 0, 1, 1.0)]


def test_rating_history_of_crawls(spark, odd):
    rows = [
        (1, at("01T00:00"), 7.0, 10),
        (1, at("01T00:00"), 7.0, 10),  # a copy
        (1, at("03T00:00"), math.nan, 8),
        (1, at("04T00:00"), 7.5, None),
        (2, at("02T00:00"), None, None),
    ]
    pages = spark.createDataFrame(rows, "movie_id bigint, crawled_at timestamp_ntz, rating_score double, rating_count bigint")
    got = sorted((tuple(r) for r in rating_history(pages).collect()), key=lambda r: r[:2])
    assert [r[:3] + r[5:] for r in got] == [
        (1, at("01T00:00"), at("03T00:00"), None, None),
        (1, at("03T00:00"), at("04T00:00"), None, -2),
        (1, at("04T00:00"), None, None, None),
        (2, at("02T00:00"), None, None, None),
    ]
    current = catalog.movie_rating_history(spark, odd).where("valid_to IS NULL").select("movie_id", "crawled_at")
    newest = catalog.current_snapshot(spark, odd).select("movie_id", "crawled_at")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, newest.collect()))


def test_labels_keep_their_first_position(spark):
    rows = [(1, "B / A / B /  / C"), (2, "N/A"), (3, "nan"), (4, None), (5, "A / "), (6, " A / A")]
    got = cell_labels(spark.createDataFrame(rows, "id int, g string"), "id", {"g": "genre"}).collect()
    assert sorted((r.id, r.label, r.position) for r in got) == [
        (1, "A", 2), (1, "B", 1), (1, "C", 5), (2, "N/A", 1), (5, "A", 1), (6, " A", 1), (6, "A", 2),
    ]


def test_characteristic_words_leave_out_common_ones(spark):
    texts = {"x": "the the cat cat dog", "y": "the dog dog", "z": "the Cat"}
    tokens = spark.createDataFrame([(f, w) for f, t in texts.items() for w in t.split()], "file string, token string")
    got = sorted(tuple(r) for r in characteristic_words(tokens, "file").collect())
    alone, shared = math.log(3), math.log(1.5)
    assert got == [
        ("x", 1, "cat", 2, 1, round(2 * alone, 6)),
        ("x", 2, "dog", 1, 2, round(shared, 6)),
        ("y", 1, "dog", 2, 2, round(2 * shared, 6)),
        ("z", 1, "Cat", 1, 1, round(alone, 6)),
    ]
