"""Movie-catalog reports against their reference SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from reelstat.plans import catalog, catalog_sql
from tests.conftest import assert_same_rows

CASES = [
    ("schema_report", catalog.schema_report, catalog_sql.SCHEMA_REPORT_SQL, True),
    ("preview_rows", catalog.preview_rows, catalog_sql.PREVIEW_ROWS_SQL, False),
    ("missing_value_profile", catalog.missing_value_profile, catalog_sql.MISSING_VALUE_PROFILE_SQL, False),
    ("missing_token_breakdown", catalog.missing_token_breakdown, catalog_sql.MISSING_TOKEN_BREAKDOWN_SQL, False),
    ("missing_cells", catalog.missing_cells, catalog_sql.MISSING_CELLS_SQL, False),
    ("duplicate_crawl_rows", catalog.duplicate_crawl_rows, catalog_sql.DUPLICATE_CRAWL_ROWS_SQL, False),
    ("cleaning_audit", catalog.cleaning_audit, catalog_sql.CLEANING_AUDIT_SQL, False),
    ("score_imputation_mean", catalog.score_imputation_mean, catalog_sql.SCORE_IMPUTATION_MEAN_SQL, False),
    ("rating_score_imputed", catalog.rating_score_imputed, catalog_sql.RATING_SCORE_IMPUTED_SQL, False),
    ("movies_cleaned", catalog.movies_cleaned, catalog_sql.MOVIES_CLEANED_SQL, False),
    ("movies_cleaned_strict", catalog.movies_cleaned_strict, catalog_sql.MOVIES_CLEANED_STRICT_SQL, False),
    ("rating_statistics", catalog.rating_statistics, catalog_sql.RATING_STATISTICS_SQL, False),
    ("country_leaderboard", catalog.country_leaderboard, catalog_sql.COUNTRY_LEADERBOARD_SQL, True),
    ("director_leaderboard", catalog.director_leaderboard, catalog_sql.DIRECTOR_LEADERBOARD_SQL, True),
    ("genre_leaderboard", catalog.genre_leaderboard, catalog_sql.GENRE_LEADERBOARD_SQL, True),
    ("popular_top_rated", catalog.popular_top_rated, catalog_sql.POPULAR_TOP_RATED_SQL, True),
    ("country_dense_rank", catalog.country_dense_rank, catalog_sql.COUNTRY_DENSE_RANK_SQL, False),
    ("movies_in_large_countries", catalog.movies_in_large_countries, catalog_sql.MOVIES_IN_LARGE_COUNTRIES_SQL, False),
    ("yearly_rating_trend", catalog.yearly_rating_trend, catalog_sql.YEARLY_RATING_TREND_SQL, True),
    ("yearly_title_trend", catalog.yearly_title_trend, catalog_sql.YEARLY_TITLE_TREND_SQL, True),
    ("country_year_trend", catalog.country_year_trend, catalog_sql.COUNTRY_YEAR_TREND_SQL, False),
    ("top_rated_per_year", catalog.top_rated_per_year, catalog_sql.TOP_RATED_PER_YEAR_SQL, False),
    ("country_rating_statistics", catalog.country_rating_statistics, catalog_sql.COUNTRY_RATING_STATISTICS_SQL, False),
    ("movie_snapshot_view", catalog.current_snapshot, catalog_sql.MOVIE_SNAPSHOT_UPSERT_SQL, False),
    (
        "snapshot_country_leaderboard",
        catalog.snapshot_country_leaderboard,
        catalog_sql.SNAPSHOT_COUNTRY_LEADERBOARD_SQL,
        True,
    ),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, name, query, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), sql, folder, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_country_quartiles_within_rank_error(spark, request, which):
    import math

    from tests.conftest import duck_for

    folder = request.getfixturevalue(which)
    sql = f"WITH {catalog_sql.CLEANED_MOVIES_CTE} SELECT countries, list_sort(list(rating_score)) FROM movies WHERE countries IS NOT NULL GROUP BY countries"
    values = dict(duck_for(folder).execute(sql).fetchall())
    got = catalog.approx_rating_quantiles_by_country(spark, folder).collect()
    assert len(got) == len(values)
    for row in got:
        ordered = values[row["countries"]]
        n = len(ordered)
        assert row["movie_count"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= math.ceil(0.01 * n)


def test_best_per_country_keeps_three_distinct_ratings(spark, sf001):
    rows = [r.asDict() for r in catalog.cleaned(spark, sf001).select("countries", "rating_score", "rating_count", "movie_id").collect()]
    by_country = {}
    for r in rows:
        if r["countries"] is not None:
            by_country.setdefault(r["countries"], []).append((-r["rating_score"], -(r["rating_count"] or -1), r["movie_id"]))
    want = []
    for country, movies in by_country.items():
        places = sorted({m[:2] for m in movies})[:3]
        want += [(country, places.index(m[:2]) + 1, m[2]) for m in movies if m[:2] in places and len(movies) >= 100]
    got = [(r["countries"], r["rank"], r["movie_id"]) for r in catalog.best_per_country(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_search_treats_values_as_data(spark, odd):
    found = catalog.search_country(spark, odd, min_score=6.0).collect()
    want = [
        r.movie_id
        for r in catalog.cleaned(spark, odd).collect()
        if "United States" in (r.countries or "").split(" / ") and r.year and 1990 <= r.year <= 2024 and r.rating_score >= 6.0
    ]
    assert sorted(r.movie_id for r in found) == sorted(want)
    assert catalog.search_country(spark, odd, country="x' OR '1' = '1", min_score=0.0).count() == 0


def test_constant_fill(spark, odd):
    filled = catalog.movies_constant_fill(spark, odd)
    assert filled.count() == catalog.catalog(spark, odd).count()
    assert filled.where("rating_score is null or isnan(rating_score) or rating_count is null or countries is null").count() == 0
