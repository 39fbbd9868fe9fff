"""Reference SQL (DuckDB dialect) for the movie-catalog reports.

Each constant states, independently of the Spark plan, what one report of
``reelstat.plans.catalog`` returns when the tables are registered as views
under their names. The test suite runs both and compares the results.
"""

# Missing-cell rule over the text form of a cell: NULL, '' or nan/null/\N in any case.
_MISSING = "({c} IS NULL OR CAST({c} AS VARCHAR) = '' OR lower(CAST({c} AS VARCHAR)) IN ('nan', 'null', '\\n'))"

_COLUMNS = [
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "directors",
    "actors",
    "languages",
    "runtime",
    "summary",
    "crawled_at",
]
_TEXT_COLUMNS = ["title", "original_title", "genres", "countries", "directors", "actors", "languages", "runtime", "summary"]

# Cleaned movies: mean of usable scores over all raw rows (7.0 if NULL or 0) fills NULL/NaN; NULL genres dropped.
CLEANED_MOVIES_CTE = """
fill AS (
    SELECT CASE WHEN m IS NULL OR m = 0 THEN 7.0 ELSE m END AS fill_value
    FROM (SELECT avg(CASE WHEN NOT isnan(rating_score) THEN rating_score END) AS m FROM movie_catalog)
),
movies AS (
    SELECT c.* REPLACE (CASE WHEN c.rating_score IS NULL OR isnan(c.rating_score)
                             THEN fill.fill_value ELSE c.rating_score END AS rating_score)
    FROM movie_catalog c, fill
    WHERE c.genres IS NOT NULL
)
"""

_ROUND2 = "CAST(round(CAST(round(avg({v}), 9) AS DECIMAL(38,9)), 2) AS DOUBLE)"

SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'movie_catalog'
"""

PREVIEW_ROWS_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN length({c}) > 20 THEN substr({c}, 1, 17) || '...' ELSE {c} END AS {c}" if c in _TEXT_COLUMNS else c
        for c in _COLUMNS
    )
    + " FROM movie_catalog ORDER BY movie_id, crawled_at LIMIT 20"
)

MISSING_VALUE_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS n FROM movie_catalog), per_col AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_MISSING.format(c=c)}) AS BIGINT) AS missing_count FROM movie_catalog"
        for c in _COLUMNS
    )
    + ") SELECT column_name, missing_count, CASE WHEN n = 0 THEN NULL ELSE missing_count / n END AS missing_ratio,"
    " CASE WHEN n = 0 THEN NULL ELSE"
    " CAST((2 * CAST(missing_count AS HUGEINT) * 1000000 + n) // (2 * n) // 10000 AS VARCHAR) || '.' ||"
    " lpad(CAST((2 * CAST(missing_count AS HUGEINT) * 1000000 + n) // (2 * n) % 10000 AS VARCHAR), 4, '0') || '%' END"
    " AS missing_pct_text FROM per_col, t"
)

_KIND = (
    "CASE WHEN {c} IS NULL THEN 'NULL' WHEN CAST({c} AS VARCHAR) = '' THEN 'empty' "
    "WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', 'null', '\\n') THEN lower(CAST({c} AS VARCHAR)) END"
)

MISSING_TOKEN_BREAKDOWN_SQL = (
    "SELECT column_name, kind, count(*) AS cells FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_KIND.format(c=c)} AS kind FROM movie_catalog" for c in _COLUMNS)
    + ") WHERE kind IS NOT NULL GROUP BY column_name, kind"
)

MISSING_CELLS_SQL = " UNION ALL ".join(
    f"SELECT movie_id, crawled_at, '{c}' AS column_name FROM movie_catalog WHERE {_MISSING.format(c=c)}" for c in _COLUMNS
)

# Copies are rows equal in every column (NULL equals NULL in grouping).
DUPLICATE_CRAWL_ROWS_SQL = (
    "SELECT movie_id, crawled_at, count(*) AS copies FROM movie_catalog GROUP BY "
    + ", ".join(_COLUMNS)
    + " HAVING count(*) >= 2"
)

CLEANING_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE genres IS NOT NULL) AS rows_after,
       count(*) - count(*) FILTER (WHERE genres IS NOT NULL) AS rows_removed
FROM movie_catalog
"""

SCORE_IMPUTATION_MEAN_SQL = """
SELECT raw_mean, scored_rows,
       CASE WHEN raw_mean IS NULL OR raw_mean = 0 THEN 7.0 ELSE raw_mean END AS fill_value
FROM (SELECT avg(CASE WHEN NOT isnan(rating_score) THEN rating_score END) AS raw_mean,
             count(CASE WHEN NOT isnan(rating_score) THEN rating_score END) AS scored_rows
      FROM movie_catalog)
"""

RATING_SCORE_IMPUTED_SQL = """
WITH fill AS (
    SELECT CASE WHEN m IS NULL OR m = 0 THEN 7.0 ELSE m END AS fill_value
    FROM (SELECT avg(CASE WHEN NOT isnan(rating_score) THEN rating_score END) AS m FROM movie_catalog)
)
SELECT movie_id, crawled_at,
       CASE WHEN rating_score IS NULL OR isnan(rating_score) THEN fill_value ELSE rating_score END AS rating_score
FROM movie_catalog, fill
"""

MOVIES_CLEANED_SQL = f"WITH {CLEANED_MOVIES_CTE} SELECT * FROM movies"

MOVIES_CLEANED_STRICT_SQL = (
    "WITH strict AS (SELECT "
    + ", ".join(f"CASE WHEN {_MISSING.format(c=c)} THEN NULL ELSE {c} END AS {c}" if c in _TEXT_COLUMNS else c for c in _COLUMNS)
    + " FROM movie_catalog), "
    + CLEANED_MOVIES_CTE.replace("FROM movie_catalog", "FROM strict")
    + " SELECT * FROM movies"
)

RATING_STATISTICS_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT 'rating_score' AS column_name, avg(rating_score) AS mean, stddev_samp(rating_score) AS stddev,
       CAST(min(rating_score) AS DOUBLE) AS min, CAST(max(rating_score) AS DOUBLE) AS max FROM movies
UNION ALL
SELECT 'rating_count', avg(rating_count), stddev_samp(rating_count),
       CAST(min(rating_count) AS DOUBLE), CAST(max(rating_count) AS DOUBLE) FROM movies
"""


def _leaderboard(key: str, source: str = "movies") -> str:
    return f"""
SELECT {key}, count(*) AS movie_count, {_ROUND2.format(v="rating_score")} AS avg_rating
FROM {source} GROUP BY {key} HAVING count(*) >= 50
ORDER BY avg_rating DESC, {key} ASC NULLS LAST LIMIT 10
"""


COUNTRY_LEADERBOARD_SQL = f"WITH {CLEANED_MOVIES_CTE} {_leaderboard('countries')}"
DIRECTOR_LEADERBOARD_SQL = f"WITH {CLEANED_MOVIES_CTE} {_leaderboard('directors')}"
GENRE_LEADERBOARD_SQL = f"WITH {CLEANED_MOVIES_CTE} {_leaderboard('genres')}"

POPULAR_TOP_RATED_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT movie_id, title, rating_score, rating_count, directors, year, crawled_at
FROM movies WHERE rating_score >= 9.0
ORDER BY rating_count DESC NULLS LAST, movie_id ASC, crawled_at ASC LIMIT 10
"""

COUNTRY_DENSE_RANK_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT countries, movie_id, crawled_at,
       CAST(dense_rank() OVER (PARTITION BY countries
                               ORDER BY rating_score DESC, rating_count DESC NULLS LAST) AS INTEGER) AS rank
FROM movies WHERE countries IS NOT NULL
"""

MOVIES_IN_LARGE_COUNTRIES_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT movie_id, crawled_at, countries, title, rating_score, rating_count
FROM movies
WHERE countries IN (SELECT countries FROM movies WHERE countries IS NOT NULL
                    GROUP BY countries HAVING count(*) >= 100)
"""

_YEAR_FILTER = "year >= 1990 AND year <= 2024 AND NOT isnan(year)"

YEARLY_RATING_TREND_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT CAST(trunc(year) AS INTEGER) AS release_year, count(*) AS count,
       {_ROUND2.format(v="rating_score")} AS avg_rating
FROM movies WHERE {_YEAR_FILTER}
GROUP BY 1 ORDER BY 1
"""

YEARLY_TITLE_TREND_SQL = f"""
WITH fill AS (
    SELECT avg(CASE WHEN NOT isnan(rating_score) THEN rating_score END) AS fill_value FROM movie_catalog
),
movies AS (
    SELECT c.* REPLACE (CASE WHEN c.rating_score IS NULL OR isnan(c.rating_score)
                             THEN fill.fill_value ELSE c.rating_score END AS rating_score)
    FROM movie_catalog c, fill WHERE c.genres IS NOT NULL
)
SELECT CAST(trunc(year) AS INTEGER) AS release_year, count(title) AS movie_count, avg(rating_score) AS avg_rating
FROM movies WHERE {_YEAR_FILTER}
GROUP BY 1 ORDER BY 1
"""

COUNTRY_YEAR_TREND_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT countries, CAST(trunc(year) AS INTEGER) AS release_year, count(*) AS movie_count,
       {_ROUND2.format(v="rating_score")} AS avg_rating
FROM movies WHERE {_YEAR_FILTER}
GROUP BY 1, 2
"""

TOP_RATED_PER_YEAR_SQL = f"""
WITH {CLEANED_MOVIES_CTE},
ranked AS (
    SELECT CAST(trunc(year) AS INTEGER) AS release_year, movie_id, title, rating_score, rating_count,
           CAST(dense_rank() OVER (PARTITION BY CAST(trunc(year) AS INTEGER)
                                   ORDER BY rating_score DESC, rating_count DESC NULLS LAST) AS INTEGER) AS rank
    FROM movies WHERE {_YEAR_FILTER}
)
SELECT release_year, rank, movie_id, title, rating_score, rating_count FROM ranked WHERE rank <= 3
"""

COUNTRY_RATING_STATISTICS_SQL = f"""
WITH {CLEANED_MOVIES_CTE}
SELECT countries, count(*) AS movie_count, avg(rating_score) AS score_mean,
       stddev_samp(rating_score) AS score_stddev, min(rating_score) AS score_min,
       max(rating_score) AS score_max, avg(rating_count) AS votes_mean
FROM movies GROUP BY countries
"""

# Latest crawl per movie (rows equal in movie_id and crawled_at are identical copies).
SNAPSHOT_CTE = """
snapshot AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC) AS rn FROM movie_catalog
    ) WHERE rn = 1
)
"""

MOVIE_SNAPSHOT_UPSERT_SQL = f"WITH {SNAPSHOT_CTE} SELECT * FROM snapshot"

SNAPSHOT_COUNTRY_LEADERBOARD_SQL = (
    f"WITH {SNAPSHOT_CTE}, "
    + CLEANED_MOVIES_CTE.replace("FROM movie_catalog", "FROM snapshot")
    + _leaderboard("countries")
)

MOVIE_RATING_HISTORY_SQL = """
WITH crawls AS (SELECT DISTINCT movie_id, crawled_at, rating_score, rating_count FROM movie_catalog)
SELECT movie_id, crawled_at, lead(crawled_at) OVER w AS valid_to, rating_score, rating_count,
       CASE WHEN NOT isnan(rating_score) AND NOT isnan(lag(rating_score) OVER w)
            THEN rating_score - lag(rating_score) OVER w END AS score_change,
       rating_count - lag(rating_count) OVER w AS votes_gained
FROM crawls WINDOW w AS (PARTITION BY movie_id ORDER BY crawled_at)
"""

MOVIE_LABELS_SQL = f"WITH {SNAPSHOT_CTE}, cells AS (" + " UNION ALL ".join(
    f"SELECT movie_id, '{kind}' AS kind, CASE WHEN NOT {_MISSING.format(c=c)} THEN string_split({c}, ' / ') END AS parts FROM snapshot"
    for c, kind in [("genres", "genre"), ("countries", "country"), ("directors", "director"), ("actors", "actor")]
) + """), placed AS (
    SELECT movie_id, kind, unnest(parts) AS label, generate_subscripts(parts, 1) AS position FROM cells
)
SELECT movie_id, kind, label, CAST(min(position) AS INTEGER) AS position
FROM placed WHERE trim(label, ' ') <> '' GROUP BY ALL
"""

PEOPLE_PROFILES_SQL = f"""
WITH credits AS (SELECT * FROM ({MOVIE_LABELS_SQL}) WHERE kind IN ('director', 'actor')),
{SNAPSHOT_CTE},
roles AS (SELECT label AS person, movie_id, bool_or(kind = 'director') AS d, bool_or(kind = 'actor') AS a FROM credits GROUP BY ALL),
shared AS (
    SELECT x.person, y.person AS other, count(*) AS n
    FROM roles x JOIN roles y ON x.movie_id = y.movie_id AND x.person <> y.person GROUP BY ALL
),
closest AS (
    SELECT *, count(*) OVER (PARTITION BY person) AS colleagues FROM shared
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY n DESC, other) = 1
)
SELECT person, count(*) AS movies, count_if(d) AS directed, count_if(a) AS acted,
       CAST(min(trunc(year)) FILTER (NOT isnan(year)) AS INTEGER) AS first_year,
       CAST(max(trunc(year)) FILTER (NOT isnan(year)) AS INTEGER) AS last_year,
       avg(rating_score) FILTER (NOT isnan(rating_score)) AS avg_rating,
       coalesce(any_value(colleagues), 0) AS colleagues, any_value(other) AS closest_colleague,
       coalesce(any_value(n), 0) AS shared_movies
FROM roles JOIN snapshot USING (movie_id) LEFT JOIN closest USING (person) GROUP BY person
"""

MOVIE_SEARCH_SQL = f"""
WITH {SNAPSHOT_CTE},
phrases AS (SELECT unnest(['Hong Kong martial arts', 'turijutu, PESUBREM', 'dra shi']) AS phrase),
asked AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\\pL\\pM\\pN]+')) AS term FROM phrases),
words AS (
    SELECT movie_id, title, regexp_extract_all(
        lower(concat_ws(' ', title, genres, countries, directors, actors, summary)), '[\\pL\\pM\\pN]+') AS terms
    FROM snapshot
),
total AS (SELECT count(*) AS movies, avg(len(terms)) AS mean FROM words),
found AS (
    SELECT movie_id, term, any_value(size) AS size, count(*) AS f
    FROM (SELECT movie_id, unnest(terms) AS term, len(terms) AS size FROM words) WHERE term IN (SELECT term FROM asked) GROUP BY ALL
),
weighed AS (SELECT term, ln(1 + (any_value(movies) - count(*) + 0.5) / (count(*) + 0.5)) AS w FROM found, total GROUP BY term),
scored AS (
    SELECT phrase, movie_id, round(sum(w * 2.2 * f / (f + 0.3 + 0.9 * size / mean)), 6) AS score
    FROM asked JOIN found USING (term) JOIN weighed USING (term), total GROUP BY phrase, movie_id
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, movie_id) AS INTEGER) AS rank, movie_id, title, score
FROM scored JOIN words USING (movie_id) QUALIFY rank <= 10
"""
