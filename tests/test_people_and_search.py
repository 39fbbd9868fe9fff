"""Profiles of people and the movie search, against reference SQL and small invented movies."""

from __future__ import annotations

import math

import pytest

from reelstat.operators import search
from reelstat.operators.people import people_profiles
from reelstat.operators.search import search_index, write_index
from reelstat.plans import catalog, catalog_sql
from reelstat.session import new_run_folder
from tests.conftest import assert_same_rows

CASES = [
    ("people", catalog.people_profiles, catalog_sql.PEOPLE_PROFILES_SQL),
    ("search", catalog.movie_search, catalog_sql.MOVIE_SEARCH_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), sql, folder)


def test_profiles_count_roles_and_colleagues(spark):
    rows = [
        (1, 1999.5, 8.0, "Ann / Bo", "Ann / Cy"),
        (2, math.nan, math.nan, "Ann", "Cy / Bo"),
        (3, None, None, "Dee", None),
    ]
    movies = spark.createDataFrame(rows, "movie_id bigint, year double, rating_score double, directors string, actors string")
    got = sorted(tuple(r) for r in people_profiles(movies).collect())
    assert got == [
        ("Ann", 2, 2, 1, 1999, 1999, 8.0, 2, "Bo", 2),
        ("Bo", 2, 1, 1, 1999, 1999, 8.0, 2, "Ann", 2),
        ("Cy", 2, 0, 2, 1999, 1999, 8.0, 2, "Ann", 2),
        ("Dee", 1, 1, 0, None, None, None, 0, None, 0),
    ]


def test_search_ignores_case_order_and_punctuation(spark):
    rows = [(1, "Red river", None), (2, "The RED house", "red, red!"), (3, None, None), (4, "Élan", "x"), (5, "Red river", None)]
    path = new_run_folder(spark, "test-index")
    write_index(spark.createDataFrame(rows, "id int, title string, plot string"), "id", ["title", "plot"], ["title"], path)

    def answers(phrase, k=10):
        return [(r.id, r.title, r.score) for r in sorted(search_index(spark, path, "id", [phrase], k).collect(), key=lambda r: r["rank"])]

    weight = lambda n: math.log(1 + (5 - n + 0.5) / (n + 0.5))
    river = round((weight(3) + weight(2)) * 2.2 / (1.3 + 0.9 * 2 / 2.2), 6)
    house = round(weight(3) * 2.2 * 3 / (3.3 + 0.9 * 5 / 2.2), 6)
    assert answers("river: Red RED") == [(1, "Red river", river), (5, "Red river", river), (2, "The RED house", house)]
    assert answers("red river") == answers("river: Red RED")
    assert [a[0] for a in answers("red river", 1)] == [1]
    assert [a[0] for a in answers("ÉLAN")] == [4]
    assert answers("nothing") == [] and answers("?!") == []


def test_files_of_an_index_stay_small_however_many_postings(spark, monkeypatch):
    monkeypatch.setattr(search, "FILE_POSTINGS", 100)
    rows = [(i, "red Red " + " ".join(f"w{i % 7}x{j}" for j in range(9))) for i in range(200)]
    path = new_run_folder(spark, "test-index")
    write_index(spark.createDataFrame(rows, "id int, title string"), "id", ["title"], ["title"], path)
    postings = spark.read.parquet(f"{path}/postings")
    assert postings.where("term = 'red' and occurrences = 2 and terms = 11").count() == 200 and postings.count() == 2000
    sizes = [r["count"] for r in postings.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 300
